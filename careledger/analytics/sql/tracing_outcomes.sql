-- Each tracing day with the pickup days around it.
WITH days AS (
    SELECT patient_id, encounter_type, encounter_datetime::DATE AS day, count(*) AS n_encounters
    FROM encounter WHERE voided = 0 AND encounter_datetime IS NOT NULL
    GROUP BY ALL
), tracings AS (FROM days WHERE encounter_type = 21), pickups AS (FROM days WHERE encounter_type = 18)
SELECT t.patient_id, t.day AS traced_on, t.n_encounters, earlier.day AS last_pickup_day, later.day AS return_day,
       (later.day - t.day)::INT AS days_to_return,
       coalesce(later.day - t.day <= 30 AND (again.day IS NULL OR again.day > later.day), false) AS credited
FROM tracings t
ASOF LEFT JOIN pickups earlier ON t.patient_id = earlier.patient_id AND t.day > earlier.day
ASOF LEFT JOIN pickups later ON t.patient_id = later.patient_id AND t.day <= later.day
ASOF LEFT JOIN tracings again ON t.patient_id = again.patient_id AND t.day < again.day
