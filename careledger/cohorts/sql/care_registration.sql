-- First entries in a facility's care book that lie in the period.
SELECT patient_id, location_id, min(encounter_datetime) AS registered_at
FROM (${live_answers})
WHERE encounter_type = 32 AND concept_id = 6263 AND value_coded IN (6259, 6260) AND location_id IS NOT NULL
GROUP BY ALL
HAVING registered_at BETWEEN TIMESTAMP '2010-09-21' AND TIMESTAMP '2018-12-20'
