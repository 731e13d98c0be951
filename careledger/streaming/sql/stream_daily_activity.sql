-- Live encounters per day, facility and type.
SELECT encounter_datetime::DATE AS encounter_day, location_id, encounter_type, count(*) AS n_encounters,
       count(*) FILTER (date_created::DATE - encounter_datetime::DATE > 30) AS n_late
FROM encounter
WHERE voided = 0 AND encounter_datetime IS NOT NULL
GROUP BY ALL
