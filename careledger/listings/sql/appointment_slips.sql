-- Next-pickup dates as printed.
SELECT person_id AS patient_id, location_id,
       strftime(obs_datetime, '%d/%m/%Y') AS given_on, strftime(value_datetime, '%d/%m/%Y') AS due_on
FROM obs
WHERE voided = 0 AND concept_id = 5096 AND value_datetime IS NOT NULL
