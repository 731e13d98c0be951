-- The enrolment table as stored.
SELECT * FROM patient_program
