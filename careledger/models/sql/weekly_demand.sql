-- Distinct patients with a pickup in each of the twelve forecast weeks, at facilities that had pickups before.
WITH weeks AS (
    SELECT location_id, DATE '2018-06-18' + 7 * unnest(range(12))::INT AS week_start
    FROM (${dated_pickups})
    WHERE location_id IS NOT NULL AND pickup_day < DATE '2018-06-18'
    GROUP BY location_id
)
SELECT w.location_id, week_start, count(DISTINCT patient_id) AS actual
FROM weeks w
LEFT JOIN (${dated_pickups}) p ON p.location_id = w.location_id AND date_trunc('week', pickup_day) = week_start
GROUP BY ALL
