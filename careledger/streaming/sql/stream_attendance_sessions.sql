-- Runs of a patient's promptly typed forms at a facility, broken at gaps of over four hours.
WITH forms AS (
    SELECT *, encounter_datetime > INTERVAL 4 HOUR + lag(encounter_datetime) OVER (
        PARTITION BY patient_id, location_id ORDER BY encounter_datetime
    ) AS breaks
    FROM encounter
    WHERE voided = 0 AND location_id IS NOT NULL
      AND date_created BETWEEN encounter_datetime AND encounter_datetime + INTERVAL 720 HOUR
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY patient_id, location_id ORDER BY encounter_datetime) AS run
    FROM forms
)
SELECT patient_id, location_id, min(encounter_datetime) AS started_at, max(encounter_datetime) AS ended_at,
       count(*) AS n_encounters, bool_or(encounter_type = 18) AS has_pickup
FROM numbered
GROUP BY patient_id, location_id, run
