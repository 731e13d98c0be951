-- One year after each live enrolment.
SELECT patient_program_id, patient_id, date_enrolled, date_enrolled + INTERVAL 1 YEAR AS review_at
FROM patient_program
WHERE voided = 0
