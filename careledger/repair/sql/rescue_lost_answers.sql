-- For each question that a survivor lacks, the superseded copy with the highest id that answers it.
WITH asked AS (
    SELECT encounter_id, concept_id, count(*) AS n_moved FROM obs WHERE voided = 0 GROUP BY ALL
)
SELECT superseded_by AS survivor_id, a.concept_id, a.encounter_id, a.n_moved
FROM (${superseded_encounters}) JOIN asked a USING (encounter_id)
WHERE NOT EXISTS (FROM asked own WHERE own.encounter_id = superseded_by AND own.concept_id = a.concept_id)
QUALIFY a.encounter_id = max(a.encounter_id) OVER (PARTITION BY superseded_by, a.concept_id)
