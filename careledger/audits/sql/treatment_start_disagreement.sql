-- Patients per facility by how their written start compares with the other evidence.
WITH starts AS (
    SELECT patient_id, location_id, min(happened_at::DATE) FILTER (kind = 'recorded') AS recorded,
           min(happened_at::DATE) FILTER (kind <> 'recorded') AS other
    FROM (${start_evidence})
    WHERE happened_at <= TIMESTAMP '2018-12-20'
    GROUP BY ALL
)
SELECT location_id,
       CASE WHEN recorded IS NULL THEN 'not_recorded'
            WHEN other IS NULL THEN 'recorded_only'
            WHEN other - recorded > 30 THEN 'recorded_earlier'
            WHEN recorded - other > 30 THEN 'recorded_later'
            ELSE 'agree' END AS finding,
       count(*) AS n_patients
FROM starts
GROUP BY ALL
