-- The first state entered for each patient, labelled concept and label.
SELECT patient_program_id, patient_id, state, concept_id, date_enrolled, date_completed, start_date, end_date,
       if(name IS NULL, NULL, concept_id) AS label_concept_id, name,
       coalesce(list_position(['ACTIVO NO PROGRAMA', 'INICIAR', 'ABANDONO', 'OBITOU'], name), 0)::INT AS label_rank
FROM (${labelled_states})
QUALIFY row_number() OVER (PARTITION BY patient_id, label_concept_id, name ORDER BY patient_state_id) = 1
