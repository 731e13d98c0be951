-- The earliest written start date by the register's cut-off.
SELECT patient_id, location_id, min(happened_at) AS recorded_at
FROM (${start_evidence})
WHERE kind = 'recorded' AND happened_at <= TIMESTAMP '2018-12-20'
GROUP BY ALL
