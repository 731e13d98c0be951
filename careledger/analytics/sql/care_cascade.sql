-- Registered patients by the stages of care that they reach.
WITH collected AS (
    SELECT patient_id, min(encounter_datetime)::DATE AS first_day, max(encounter_datetime)::DATE AS last_day
    FROM encounter
    WHERE voided = 0 AND encounter_type = 18 AND encounter_datetime <= TIMESTAMP '2018-12-20'
    GROUP BY ALL
), enrolled AS (
    SELECT * FROM (${care_enrolled}) LEFT JOIN collected USING (patient_id)
)
SELECT location_id, year(registered_at)::INT AS registration_year, count(*) AS n_registered,
       count(enrolled_at) AS n_enrolled, count(first_day) AS n_started,
       count(*) FILTER (DATE '2018-12-20' - last_day <= 90) AS n_collecting,
       median((first_day - registered_at::DATE)::DOUBLE) AS median_days_to_start
FROM (${care_registration}) LEFT JOIN enrolled USING (patient_id, location_id)
GROUP BY ALL
