-- Dated encounters grouped by patient, facility, day and visit type.
SELECT e.patient_id, location_id, encounter_datetime::DATE AS visit_day, visit_type,
       min(encounter_datetime) AS started_at, max(encounter_datetime) AS stopped_at, count(*) AS n_encounters
FROM encounter e JOIN (${classify_visits}) USING (encounter_id)
WHERE encounter_datetime IS NOT NULL AND visit_type IS NOT NULL
GROUP BY ALL
