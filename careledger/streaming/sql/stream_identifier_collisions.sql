-- Patient numbers with several holders, in the order in which these got them.
WITH holders AS (
    SELECT identifier, patient_id, min(date_created) AS since FROM (${patient_numbers}) GROUP BY ALL
)
SELECT identifier, count(*) AS n_patients, first(patient_id ORDER BY since, patient_id) AS first_patient_id,
       list(since ORDER BY since)[2] AS collided_at
FROM holders
GROUP BY ALL
HAVING n_patients >= 2
