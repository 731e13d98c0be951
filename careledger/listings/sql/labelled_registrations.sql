-- Care-book entries with each label of the patient other than abandonment.
SELECT * FROM (${care_registration}) JOIN (${care_state_labels}) USING (patient_id) WHERE name <> 'ABANDONO'
