-- Answers on superseded copies that their survivor lacks.
WITH lost AS (
    SELECT superseded_by AS survivor_id, concept_id, value_coded, value_datetime, value_numeric, value_text
    FROM (${superseded_encounters}) JOIN obs USING (encounter_id) WHERE voided = 0
    EXCEPT
    SELECT encounter_id, concept_id, value_coded, value_datetime, value_numeric, value_text FROM obs WHERE voided = 0
), asked AS (
    SELECT DISTINCT encounter_id AS survivor_id, concept_id, true AS is_answered FROM obs WHERE voided = 0
)
SELECT survivor_id, concept_id, patient_id, count(*) AS n_lost, if(is_answered, 'conflict', 'missing') AS kind
FROM lost JOIN encounter ON encounter_id = survivor_id LEFT JOIN asked USING (survivor_id, concept_id)
GROUP BY ALL
