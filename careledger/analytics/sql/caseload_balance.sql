-- Each patient's standing at a month end compared with that at the month end before.
WITH ends AS (
    SELECT month_end FROM (${month_ends}) UNION SELECT DATE '2010-08-31'
), standings AS (
    SELECT month_end, patient_id, location_id, month_end - coalesce(due_at::DATE, pickup_day + 30) <= 60 AS active
    FROM (${dated_pickups}) JOIN patient USING (patient_id) JOIN ends ON pickup_day <= month_end
    WHERE voided = 0
    QUALIFY row_number() OVER (
        PARTITION BY month_end, patient_id ORDER BY encounter_datetime DESC, encounter_id DESC
    ) = 1
), compared AS (
    SELECT *, lag(active) OVER history AS was_active, lag(location_id) OVER history AS was_at
    FROM standings
    WINDOW history AS (PARTITION BY patient_id ORDER BY month_end)
), entries AS (
    SELECT month_end, location_id, true AS closes,
           CASE WHEN was_active IS NULL THEN 'new' WHEN NOT was_active THEN 'returned'
                WHEN was_at IS DISTINCT FROM location_id THEN 'in' END AS reason
    FROM compared WHERE active
    UNION ALL
    SELECT month_end, was_at, false,
           CASE WHEN NOT active THEN 'interrupted' WHEN was_at IS DISTINCT FROM location_id THEN 'out' END
    FROM compared WHERE was_active
)
SELECT month_end, location_id, count(*) FILTER (NOT closes) AS n_opening,
       count(*) FILTER (reason = 'new') AS n_new, count(*) FILTER (reason = 'returned') AS n_returned,
       count(*) FILTER (reason = 'in') AS n_moved_in, count(*) FILTER (reason = 'out') AS n_moved_out,
       count(*) FILTER (reason = 'interrupted') AS n_interrupted, count(*) FILTER (closes) AS n_closing
FROM entries
WHERE month_end >= DATE '2010-09-30'
GROUP BY ALL
