-- Live encounters, visits and enrolments in one list.
SELECT 'encounter' AS table_name, encounter_id AS row_id, patient_id, location_id, encounter_datetime AS happened_at
FROM encounter WHERE voided = 0
UNION ALL
SELECT 'visit', visit_id, patient_id, location_id, date_started FROM visit WHERE voided = 0
UNION ALL
SELECT 'patient_program', patient_program_id, patient_id, location_id, date_enrolled
FROM patient_program WHERE voided = 0
