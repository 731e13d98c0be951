-- The gaps between pickup days of patients with at least four.
WITH gaps AS (
    SELECT patient_id, pickup_day - lag(pickup_day) OVER (PARTITION BY patient_id ORDER BY pickup_day) AS gap
    FROM (${dated_pickups})
    WHERE pickup_day BETWEEN DATE '2010-09-21' AND DATE '2018-12-20'
    GROUP BY patient_id, pickup_day
)
SELECT patient_id, avg(gap) AS mean_gap, stddev_pop(gap) AS sd_gap, avg((gap > 100)::INT) AS long_gap_share
FROM gaps
GROUP BY patient_id
HAVING count(gap) >= 3
