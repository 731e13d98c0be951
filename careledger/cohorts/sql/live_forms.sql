-- Live encounters of live patients.
SELECT e.* FROM encounter e JOIN patient p USING (patient_id) WHERE e.voided = 0 AND p.voided = 0
