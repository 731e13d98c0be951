-- Live enrolments of live patients.
SELECT g.* FROM patient_program g JOIN patient p USING (patient_id) WHERE g.voided = 0 AND p.voided = 0
