-- The latest live follow-up time by the cut-off, and the latest date on any follow-up form of that time.
WITH latest AS (
    SELECT patient_id, location_id, max(f.encounter_datetime) AS encounter_datetime
    FROM (${live_forms}) f WHERE encounter_type IN (6, 9) AND f.encounter_datetime <= TIMESTAMP '2018-06-20'
    GROUP BY patient_id, location_id
)
SELECT patient_id, l.location_id, encounter_datetime AS seen_at, max(value_datetime) AS next_consultation
FROM latest l JOIN encounter USING (patient_id, location_id, encounter_datetime) JOIN obs o USING (encounter_id)
WHERE encounter_type IN (6, 9) AND concept_id = 1410 AND o.voided = 0
GROUP BY ALL
