-- The first counselling form that records consent.
SELECT patient_id, location_id, min(encounter_datetime) AS consented_at
FROM (${live_answers})
WHERE encounter_type IN (34, 35) AND concept_id = 6309 AND value_coded = 6307
  AND location_id IS NOT NULL AND encounter_datetime <= TIMESTAMP '2018-06-20'
GROUP BY ALL
