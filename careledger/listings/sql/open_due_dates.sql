-- The dates recorded for the person, facility and time of each latest pickup.
WITH latest AS (
    SELECT patient_id, location_id, max(encounter_datetime) AS picked_up_at
    FROM (${live_forms})
    WHERE encounter_type = 18 AND encounter_datetime <= TIMESTAMP '2018-06-20'
    GROUP BY ALL
)
SELECT DISTINCT l.*, o.value_datetime AS due_at
FROM latest l
JOIN obs o ON o.person_id = l.patient_id AND o.location_id = l.location_id AND o.obs_datetime = l.picked_up_at
WHERE o.voided = 0 AND o.concept_id = 5096 AND o.value_datetime IS NOT NULL
