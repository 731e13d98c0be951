-- Live patients with each of their distinct phones, or with none.
SELECT DISTINCT patient_id, phone FROM patient LEFT JOIN (${recorded_phones}) USING (patient_id) WHERE voided = 0
