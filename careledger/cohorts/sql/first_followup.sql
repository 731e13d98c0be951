-- The first follow-up within the period, at any facility.
SELECT patient_id, min(encounter_datetime) AS first_seen_at
FROM encounter
WHERE voided = 0 AND encounter_type IN (6, 9)
  AND encounter_datetime BETWEEN TIMESTAMP '2017-07-21' AND TIMESTAMP '2018-06-20'
GROUP BY ALL
