-- Pre-treatment states whose label ends care.
SELECT patient_state_id, patient_id, start_date, name
FROM (${labelled_states})
WHERE name IN ('INICIAR', 'ABANDONO', 'TRANSFERIDO PARA', 'OBITOU')
