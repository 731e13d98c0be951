-- Live states that are still running when the enrolment's next one starts.
SELECT patient_state_id, patient_program_id, state, start_date, end_date,
       lead(start_date) OVER (PARTITION BY patient_program_id ORDER BY start_date, patient_state_id) AS closed_on
FROM patient_state
WHERE voided = 0 AND start_date IS NOT NULL
QUALIFY coalesce(end_date, DATE 'infinity') > closed_on
