-- The earliest evidence of treatment by the cut-off, overall and by kind.
SELECT patient_id, location_id, min(happened_at) AS started_at,
       min(happened_at) FILTER (kind = 'plan') AS plan_at,
       min(happened_at) FILTER (kind = 'recorded') AS recorded_at,
       min(happened_at) FILTER (kind = 'enrolled') AS enrolled_at,
       min(happened_at) FILTER (kind = 'pickup') AS pickup_at
FROM (${start_evidence})
WHERE happened_at <= TIMESTAMP '2018-06-20'
GROUP BY ALL
