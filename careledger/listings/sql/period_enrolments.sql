-- Live enrolments made during the period.
SELECT * FROM patient_program
WHERE voided = 0 AND date_enrolled BETWEEN TIMESTAMP '2017-07-21' AND TIMESTAMP '2018-06-20'
