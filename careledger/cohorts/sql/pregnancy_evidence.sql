-- The latest sign of pregnancy on last year's forms or among the period's enrolments.
WITH signs AS (
    SELECT patient_id, location_id, TIMESTAMP '2017-06-20' AS counts_from,
           CASE WHEN concept_id = 1600 THEN encounter_datetime
                WHEN concept_id = 1279 OR (concept_id = 1982 AND value_coded = 44) THEN obs_datetime END AS happened_at
    FROM (${live_answers}) WHERE encounter_type IN (5, 6)
    UNION ALL
    SELECT patient_id, location_id, TIMESTAMP '2017-07-21', date_enrolled
    FROM patient_program WHERE voided = 0 AND program_id = 8
)
SELECT patient_id, location_id, max(happened_at) AS evidence_at
FROM signs
WHERE location_id IS NOT NULL AND happened_at BETWEEN counts_from AND TIMESTAMP '2018-06-20'
GROUP BY ALL
