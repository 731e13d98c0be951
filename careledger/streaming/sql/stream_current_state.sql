-- Each live enrolment's state with the latest start.
SELECT patient_program_id, patient_id, s.program_id, patient_state_id, state, start_date, end_date, concept_id
FROM (${live_states}) s LEFT JOIN program_workflow_state ON program_workflow_state_id = state
WHERE start_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_program_id ORDER BY start_date DESC, patient_state_id DESC) = 1
