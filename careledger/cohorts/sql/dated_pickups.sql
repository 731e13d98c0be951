-- Live pickups that have a time, each with its latest next-pickup date.
SELECT encounter_id, patient_id, location_id, encounter_datetime, encounter_datetime::DATE AS pickup_day,
       (SELECT max(value_datetime) FROM obs o
        WHERE o.encounter_id = e.encounter_id AND o.voided = 0 AND o.concept_id = 5096) AS due_at
FROM encounter e
WHERE voided = 0 AND encounter_type = 18 AND encounter_datetime IS NOT NULL
