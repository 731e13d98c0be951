-- Coverage from a list of every single day on which a patient had drugs.
WITH covered AS (
    SELECT DISTINCT patient_id, unnest(range(
        greatest(pickup_day - DATE '2017-07-21', 0), least(due_at::DATE, DATE '2018-06-21') - DATE '2017-07-21'
    )) AS day, DATE '2018-06-21' - DATE '2017-07-21' AS period_days
    FROM (${dated_pickups})
    WHERE due_at IS NOT NULL
), gaps AS (
    SELECT *, lead(day, 1, period_days) OVER (PARTITION BY patient_id ORDER BY day) - day - 1 AS gap FROM covered
)
SELECT patient_id, max(period_days - day)::INT AS days_observed, count(*)::INT AS days_covered,
       max(gap)::INT AS longest_gap, count(*) / max(period_days - day) AS coverage
FROM gaps
GROUP BY patient_id
