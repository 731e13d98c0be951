-- Starts within the period, with transfers in marked.
SELECT patient_id, location_id, started_at, transferred_on IS NOT NULL AS transferred_in
FROM (${treatment_start}) LEFT JOIN (${transferred_in}) USING (patient_id, location_id)
WHERE started_at >= TIMESTAMP '2017-07-21'
