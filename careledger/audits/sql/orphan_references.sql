-- References whose target row doesn't exist.
WITH refs(table_name, column_name, target, id, voided) AS (
    SELECT 'encounter', 'patient_id', 'patient', patient_id, voided FROM encounter
    UNION ALL SELECT 'visit', 'patient_id', 'patient', patient_id, voided FROM visit
    UNION ALL SELECT 'patient_program', 'patient_id', 'patient', patient_id, voided FROM patient_program
    UNION ALL SELECT 'patient_identifier', 'patient_id', 'patient', patient_id, voided FROM patient_identifier
    UNION ALL SELECT 'obs', 'person_id', 'patient', person_id, voided FROM obs
    UNION ALL SELECT 'person_name', 'person_id', 'patient', person_id, voided FROM person_name
    UNION ALL SELECT 'person_address', 'person_id', 'patient', person_id, voided FROM person_address
    UNION ALL SELECT 'person_attribute', 'person_id', 'patient', person_id, voided FROM person_attribute
    UNION ALL SELECT 'obs', 'encounter_id', 'encounter', encounter_id, voided FROM obs
    UNION ALL SELECT 'patient_state', 'patient_program_id', 'enrolment', patient_program_id, voided FROM patient_state
    UNION ALL SELECT 'patient_state', 'state', 'state', state, voided FROM patient_state
), present(target, id) AS (
    SELECT 'patient', patient_id FROM patient
    UNION ALL SELECT 'encounter', encounter_id FROM encounter
    UNION ALL SELECT 'enrolment', patient_program_id FROM patient_program
    UNION ALL SELECT 'state', program_workflow_state_id FROM program_workflow_state
)
SELECT table_name, column_name, id AS missing_id, count(*) AS n_rows, count(*) FILTER (voided = 0) AS n_live
FROM refs ANTI JOIN present USING (target, id)
WHERE id IS NOT NULL
GROUP BY ALL
