-- The latest live pickup time, and the latest date on any pickup form of that time.
WITH latest AS (
    SELECT patient_id, location_id, max(encounter_datetime) AS encounter_datetime
    FROM (${live_forms}) WHERE encounter_type = 18
    GROUP BY patient_id, location_id
)
SELECT patient_id, l.location_id, encounter_datetime AS picked_up_at, max(value_datetime) AS next_pickup
FROM latest l JOIN encounter USING (patient_id, location_id, encounter_datetime) JOIN obs o USING (encounter_id)
WHERE encounter_type = 18 AND concept_id = 5096 AND o.voided = 0
GROUP BY ALL
