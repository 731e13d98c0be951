-- Each live encounter with the latest-started visit that spans it.
SELECT e.encounter_id, e.patient_id, v.visit_id
FROM encounter e
LEFT JOIN visit v
  ON v.voided = 0 AND v.patient_id = e.patient_id AND v.location_id = e.location_id
 AND e.encounter_datetime BETWEEN v.date_started AND coalesce(v.date_stopped, TIMESTAMP 'infinity')
WHERE e.voided = 0
QUALIFY row_number() OVER (PARTITION BY e.encounter_id ORDER BY v.date_started DESC, v.visit_id DESC) = 1
