-- Consecutive pickups at different facilities, and the transfers recorded around them.
WITH moves AS (
    SELECT patient_id, lag(location_id) OVER history AS from_location, location_id AS to_location,
           lag(encounter_datetime::DATE) OVER history AS from_day, encounter_datetime::DATE AS to_day
    FROM encounter
    WHERE voided = 0 AND encounter_type = 18 AND encounter_datetime IS NOT NULL AND location_id IS NOT NULL
    WINDOW history AS (PARTITION BY patient_id ORDER BY encounter_datetime, encounter_id)
    QUALIFY from_location <> to_location
), states AS (
    SELECT * FROM (${live_states}) WHERE program_id = 2
), judged AS (
    SELECT *,
           EXISTS (FROM states s WHERE s.patient_id = m.patient_id AND s.location_id = from_location
                   AND s.state = 7 AND s.start_date BETWEEN from_day AND to_day) AS sent,
           EXISTS (FROM states s WHERE s.patient_id = m.patient_id AND s.location_id = to_location
                   AND s.state = 29 AND abs(s.start_date - to_day) <= 30) AS received
    FROM moves m
)
SELECT from_location, to_location, count(*) AS n_moves, count(DISTINCT patient_id) AS n_patients,
       count(*) FILTER (sent) AS n_declared_out, count(*) FILTER (received) AS n_declared_in,
       count(*) FILTER (NOT sent AND NOT received) AS n_silent
FROM judged
GROUP BY ALL
