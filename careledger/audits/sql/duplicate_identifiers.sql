-- The holders of each patient number that stands on several rows.
SELECT identifier, patient_id, count(*) AS own_rows,
       (sum(count(*)) OVER number)::BIGINT AS n_rows, count(*) OVER number AS n_patients
FROM (${patient_numbers})
GROUP BY identifier, patient_id
WINDOW number AS (PARTITION BY identifier)
QUALIFY n_rows >= 2
