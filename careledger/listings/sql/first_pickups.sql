-- Each patient's first pickup time.
SELECT patient_id, min(encounter_datetime) AS first_pickup FROM (${dated_pickups}) GROUP BY ALL
