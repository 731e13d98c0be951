-- Pickup days of live patients that name a later due day, with their outcome and risk factors.
WITH days AS (
    SELECT patient_id, pickup_day, max(due_at)::DATE AS due_day,
           lead(pickup_day) OVER history AS next_day, lag(pickup_day) OVER history IS NULL AS first_pickup
    FROM (${dated_pickups})
    GROUP BY patient_id, pickup_day
    WINDOW history AS (PARTITION BY patient_id ORDER BY pickup_day)
)
SELECT patient_id, pickup_day, due_day, next_day IS NULL OR next_day > due_day + 3 AS was_late,
       coalesce(upper(gender) = 'M', false) AS male,
       coalesce(round((pickup_day - birthdate) / 365) BETWEEN 15 AND 24, false) AS age_15_24, first_pickup
FROM days JOIN patient USING (patient_id)
WHERE voided = 0 AND due_day > pickup_day
