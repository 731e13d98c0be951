-- Members of the treatment programme without an open exit, judged by their latest pickup anywhere.
WITH latest AS (
    SELECT patient_id, encounter_datetime AS picked_up_at, location_id AS pickup_location,
           coalesce(due_at::DATE, pickup_day + 30) AS due_day
    FROM (${dated_pickups})
    WHERE encounter_datetime <= TIMESTAMP '2018-12-20'
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY encounter_datetime DESC, encounter_id DESC) = 1
), exits AS (
    SELECT patient_id, location_id FROM (${open_exits}) WHERE start_date <= DATE '2018-12-20'
)
SELECT patient_id, location_id, enrolled_at, picked_up_at, pickup_location, due_day,
       CASE WHEN enrolled_at::DATE < DATE '2018-10-21' AND due_day IS NULL THEN 'never_collected'
            WHEN enrolled_at::DATE < DATE '2018-10-21' AND due_day < DATE '2018-10-21' THEN 'lost'
            WHEN pickup_location <> location_id AND picked_up_at > enrolled_at THEN 'moved' END AS finding
FROM (${program_members}) ANTI JOIN exits USING (patient_id, location_id) LEFT JOIN latest USING (patient_id)
WHERE program_id = 2 AND finding IS NOT NULL
