-- Live observations on live forms, with the patient, facility and time of the form.
SELECT e.encounter_id, e.patient_id, e.location_id, e.encounter_type, e.encounter_datetime,
       o.concept_id, o.obs_datetime, o.value_coded, o.value_datetime, o.value_numeric, o.value_text
FROM (${live_forms}) e JOIN obs o USING (encounter_id)
WHERE o.voided = 0
