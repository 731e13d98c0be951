-- The summary of all pickups, made at once.
SELECT patient_id, location_id, min(encounter_datetime) AS first_pickup, max(encounter_datetime) AS last_pickup,
       count(DISTINCT encounter_datetime) AS n_pickups,
       last(encounter_id ORDER BY encounter_datetime, encounter_id) AS last_encounter_id
FROM encounter
WHERE voided = 0 AND encounter_type = 18 AND encounter_datetime IS NOT NULL
GROUP BY ALL
