-- Questions that an encounter answers several times in the same way.
WITH answers AS (
    SELECT * EXCLUDE (date_created), count(*) AS copies
    FROM obs WHERE voided = 0 AND encounter_id IS NOT NULL
    GROUP BY ALL
)
SELECT encounter_id, concept_id, sum(copies - 1)::BIGINT AS n_voided, count(*) AS n_kept
FROM answers
GROUP BY ALL
HAVING n_voided > 0
