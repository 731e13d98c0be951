-- Each patient's earliest dated event.
SELECT patient_id, min(happened_at) AS first_contact_at
FROM (${patient_timeline})
WHERE happened_at IS NOT NULL
GROUP BY ALL
