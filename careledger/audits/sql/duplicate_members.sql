-- Live encounters that share patient, type and time with another.
SELECT encounter_id, patient_id, encounter_type, encounter_datetime, location_id,
       count(*) OVER form AS group_size,
       if(encounter_datetime IS NULL, NULL, max(encounter_id) OVER form) AS keep_id
FROM encounter
WHERE voided = 0
WINDOW form AS (PARTITION BY patient_id, encounter_type, encounter_datetime)
QUALIFY group_size >= 2
