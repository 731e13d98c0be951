-- Patients at each month end by how far past its due day their latest pickup is.
WITH latest AS (
    SELECT month_end, location_id, month_end - coalesce(due_at::DATE, pickup_day + 30) AS days_late
    FROM (${dated_pickups}) JOIN patient USING (patient_id) JOIN (${month_ends}) ON pickup_day <= month_end
    WHERE voided = 0
    QUALIFY row_number() OVER (
        PARTITION BY month_end, patient_id ORDER BY encounter_datetime DESC, encounter_id DESC
    ) = 1
)
SELECT month_end, location_id, count(*) FILTER (days_late < 4) AS n_on_time,
       count(*) FILTER (days_late BETWEEN 4 AND 60) AS n_late, count(*) FILTER (days_late > 60) AS n_lost
FROM latest
GROUP BY ALL
