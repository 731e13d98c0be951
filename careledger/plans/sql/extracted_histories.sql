-- What a research extract holds of each patient, which doesn't depend on its secret.
WITH forms AS (FROM encounter WHERE voided = 0), enrolments AS (FROM patient_program WHERE voided = 0)
SELECT patient_id, gender, year(birthdate)::INT AS birth_year,
       (SELECT count(*) FROM forms WHERE patient_id = p.patient_id) AS n_encounters,
       (SELECT count(*) FROM forms JOIN obs USING (encounter_id)
        WHERE patient_id = p.patient_id AND obs.voided = 0) AS n_obs,
       (SELECT count(*) FROM enrolments WHERE patient_id = p.patient_id) AS n_enrolments,
       (SELECT count(*) FROM enrolments JOIN patient_state s USING (patient_program_id)
        WHERE patient_id = p.patient_id AND s.voided = 0) AS n_states,
       (SELECT max(encounter_datetime)::DATE - min(encounter_datetime)::DATE FROM forms
        WHERE patient_id = p.patient_id)::INT AS span_days
FROM patient p
WHERE voided = 0
