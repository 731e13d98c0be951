-- Each patient's first enrolment in each programme at each facility.
SELECT patient_id, location_id, program_id, min(date_enrolled) AS enrolled_at
FROM (${live_enrolments})
WHERE location_id IS NOT NULL AND date_enrolled <= TIMESTAMP '2018-12-20'
GROUP BY ALL
