-- Consenting patients 12 to 90 days past the date of their latest pickup, and not traced since.
WITH forms AS (
    SELECT * FROM (${live_forms}) WHERE location_id IS NOT NULL AND encounter_datetime <= TIMESTAMP '2018-06-20'
), latest AS (
    SELECT patient_id, location_id, due_at, (DATE '2018-06-20' - due_at::DATE)::INT AS days_late
    FROM (${dated_pickups}) SEMI JOIN forms USING (encounter_id)
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY encounter_datetime DESC, encounter_id DESC) = 1
)
SELECT l.*, address5 AS neighbourhood, address1 AS landmark,
       (row_number() OVER (PARTITION BY l.location_id ORDER BY days_late DESC, l.patient_id))::INT AS priority
FROM latest l LEFT JOIN (${home_addresses}) USING (patient_id)
WHERE days_late BETWEEN 12 AND 90
  AND l.patient_id IN (SELECT patient_id FROM (${contact_consent}))
  AND NOT EXISTS (
      SELECT 1 FROM forms f
      WHERE f.patient_id = l.patient_id AND f.encounter_type = 21 AND f.encounter_datetime::DATE >= l.due_at::DATE
  )
