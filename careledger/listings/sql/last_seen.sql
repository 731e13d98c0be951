-- Each patient's latest encounter time.
SELECT patient_id, max(encounter_datetime) AS last_seen_at FROM encounter WHERE voided = 0 GROUP BY ALL
