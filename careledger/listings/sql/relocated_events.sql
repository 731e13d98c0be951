-- Every row of the four event tables, put at facility 410, with the facility that it had.
SELECT * EXCLUDE (location_id), location_id AS recorded_location, 410 AS location_id
FROM (
    SELECT 'obs' AS table_name, NULL::BIGINT AS row_id, person_id AS patient_id, obs_datetime AS happened_at, voided,
           location_id
    FROM obs
    UNION ALL SELECT 'encounter', encounter_id, patient_id, encounter_datetime, voided, location_id FROM encounter
    UNION ALL SELECT 'visit', visit_id, patient_id, date_started, voided, location_id FROM visit
    UNION ALL
    SELECT 'patient_program', patient_program_id, patient_id, date_enrolled, voided, location_id FROM patient_program
)
