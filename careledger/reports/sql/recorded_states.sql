-- Every state, voided or not, whose enrolment and dictionary entry exist.
SELECT patient_program_id, patient_id, g.program_id, patient_state_id, state, concept_id,
       date_enrolled, date_completed, start_date, location_id, end_date, program_workflow_id
FROM patient_state
JOIN patient_program g USING (patient_program_id)
JOIN program_workflow_state ON program_workflow_state_id = state
