-- The live enrolment with the lowest id per patient and programme.
SELECT * FROM patient_program
WHERE voided = 0
QUALIFY row_number() OVER (PARTITION BY patient_id, program_id ORDER BY patient_program_id) = 1
