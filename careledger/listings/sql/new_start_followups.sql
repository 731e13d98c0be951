-- New starts with their consent and first follow-up.
SELECT *
FROM (${new_treatment_cohort})
LEFT JOIN (${contact_consent}) USING (patient_id, location_id)
LEFT JOIN (${first_followup}) USING (patient_id)
