-- Each live encounter with its visit type; a patient's first follow-up differs from later ones.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY patient_id, encounter_type IN (6, 9) ORDER BY encounter_datetime NULLS LAST, encounter_id
    ) AS place
    FROM encounter WHERE voided = 0
)
SELECT encounter_id, patient_id, e.encounter_type, min(l.visit_type) AS visit_type
FROM numbered e
LEFT JOIN (${visit_lookup}) l
  ON l.encounter_type = e.encounter_type AND (e.encounter_type NOT IN (6, 9) OR l.visit_type = if(place = 1, 5, 3))
GROUP BY encounter_id, patient_id, e.encounter_type
