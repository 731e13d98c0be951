-- Live states of live enrolments.
SELECT g.patient_program_id, g.patient_id, g.program_id, g.location_id, g.date_enrolled,
       s.patient_state_id, s.state, s.start_date, s.end_date
FROM patient_state s JOIN patient_program g USING (patient_program_id)
WHERE s.voided = 0 AND g.voided = 0
