-- Pre-treatment states with their label's place in the order of care.
SELECT patient_state_id, patient_id, name,
       coalesce(list_position(['ACTIVO NO PROGRAMA', 'INICIAR', 'ABANDONO', 'OBITOU'], name), 0)::INT AS label_rank
FROM (${labelled_states})
