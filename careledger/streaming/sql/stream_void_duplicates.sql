-- The void list once all encounters have arrived.
SELECT encounter_id, patient_id, encounter_type, encounter_datetime FROM (${superseded_encounters})
