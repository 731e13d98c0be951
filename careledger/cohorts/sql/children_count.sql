-- The largest number of children recorded before the cut-off.
SELECT person_id AS patient_id, location_id, max(value_numeric) FILTER (NOT isnan(value_numeric)) AS children
FROM obs
WHERE voided = 0 AND concept_id = 5573 AND location_id IS NOT NULL AND obs_datetime < TIMESTAMP '2018-06-20'
GROUP BY ALL
