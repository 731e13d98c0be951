-- Pickups and home visits of one patient, facility and day at several times.
SELECT patient_id, encounter_type, location_id, encounter_datetime::DATE AS encounter_day,
       count(*) AS n_encounters, count(DISTINCT encounter_datetime) AS n_times,
       min(encounter_datetime) AS first_at, max(encounter_datetime) AS last_at, max(encounter_id) AS keep_id
FROM encounter
WHERE voided = 0 AND encounter_type IN (18, 21)
GROUP BY ALL
HAVING n_times >= 2
