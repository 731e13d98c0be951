-- The first intake form or care enrolment at each facility.
SELECT patient_id, location_id, min(happened_at) AS enrolled_at
FROM (
    SELECT patient_id, location_id, encounter_datetime AS happened_at
    FROM (${live_forms}) WHERE encounter_type IN (5, 7)
    UNION ALL
    SELECT patient_id, location_id, date_enrolled FROM (${live_enrolments}) WHERE program_id = 1
)
WHERE location_id IS NOT NULL AND happened_at <= TIMESTAMP '2018-12-20'
GROUP BY ALL
