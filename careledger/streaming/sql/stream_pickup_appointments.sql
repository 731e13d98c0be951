-- Pickups with each distinct date that was typed in within a week after them.
SELECT DISTINCT encounter_id, value_datetime AS due_at, patient_id, e.location_id, encounter_datetime AS picked_up_at
FROM encounter e JOIN obs o USING (encounter_id)
WHERE e.voided = 0 AND encounter_type = 18 AND o.voided = 0 AND concept_id = 5096 AND value_datetime IS NOT NULL
  AND o.date_created BETWEEN e.date_created AND e.date_created + INTERVAL 168 HOUR
