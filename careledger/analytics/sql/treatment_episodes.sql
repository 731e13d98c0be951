-- Runs of pickup days, broken where one is over 60 days past the previous due day.
WITH days AS (
    SELECT patient_id, pickup_day, if(due_day > pickup_day, due_day, pickup_day + 30) AS due FROM (${pickup_lateness})
), openings AS (
    SELECT patient_id, pickup_day AS first_pickup_day,
           (pickup_day - lag(due) OVER (PARTITION BY patient_id ORDER BY pickup_day))::INT AS days_away
    FROM days
    QUALIFY days_away IS NULL OR days_away > 60
)
SELECT d.patient_id, (row_number() OVER (PARTITION BY d.patient_id ORDER BY first_pickup_day))::INT AS episode,
       first_pickup_day, max(pickup_day) AS last_pickup_day, count(*) AS n_pickup_days,
       arg_max(due, pickup_day) AS due_day, days_away
FROM days d ASOF JOIN openings o ON d.patient_id = o.patient_id AND d.pickup_day >= o.first_pickup_day
GROUP BY d.patient_id, first_pickup_day, days_away
