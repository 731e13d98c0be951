-- Care-book entries of patients who were taken into care at that facility.
SELECT * FROM (${care_registration}) SEMI JOIN (${care_enrolled}) USING (patient_id, location_id)
