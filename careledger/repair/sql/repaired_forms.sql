-- Every encounter as the repair leaves it, with its remaining live observations.
SELECT e.encounter_id, e.encounter_type, e.patient_id, e.encounter_datetime,
       if(superseded_by IS NULL, e.voided, 1) AS voided, superseded_by,
       if(superseded_by IS NULL, (SELECT count(*) FROM obs o WHERE o.encounter_id = e.encounter_id AND o.voided = 0), 0)
           AS live_obs
FROM encounter e LEFT JOIN (${superseded_encounters}) USING (encounter_id)
