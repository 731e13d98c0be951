-- Each patient's latest state in each programme by the cut-off.
SELECT patient_id, s.program_id, patient_state_id, state, start_date, location_id, concept_id,
       end_date IS NULL OR end_date > DATE '2018-12-20' AS is_open,
       coalesce(concept_id IN (1707, 1706, 1366, 1256), false) AS is_exit
FROM (${live_states}) s LEFT JOIN program_workflow_state ON program_workflow_state_id = state
WHERE start_date <= DATE '2018-12-20'
QUALIFY row_number() OVER (PARTITION BY patient_id, s.program_id ORDER BY start_date DESC, patient_state_id DESC) = 1
