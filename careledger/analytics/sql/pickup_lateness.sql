-- Each pickup day with its due day, the next pickup day and the outcome.
WITH days AS (
    SELECT patient_id, pickup_day, max(due_at)::DATE AS due_day,
           lead(pickup_day) OVER (PARTITION BY patient_id ORDER BY pickup_day) AS next_pickup_day
    FROM (${dated_pickups})
    WHERE pickup_day <= DATE '2018-12-20'
    GROUP BY patient_id, pickup_day
)
SELECT *, (coalesce(next_pickup_day, DATE '2018-12-20') - due_day)::INT AS days_late,
       CASE WHEN due_day IS NULL THEN 'no_due_date'
            WHEN next_pickup_day IS NOT NULL THEN if(days_late >= 4, 'late', 'kept')
            ELSE if(days_late >= 4, 'missing', 'waiting') END AS outcome
FROM days
