-- Rows per table, and per facility for the event tables.
SELECT 'obs' AS table_name, location_id, count(*) AS n_rows FROM obs GROUP BY location_id
UNION ALL SELECT 'encounter', location_id, count(*) FROM encounter GROUP BY location_id
UNION ALL SELECT 'visit', location_id, count(*) FROM visit GROUP BY location_id
UNION ALL SELECT 'patient_program', location_id, count(*) FROM patient_program GROUP BY location_id
UNION ALL SELECT 'patient', NULL, count(*) FROM patient
UNION ALL SELECT 'person_name', NULL, count(*) FROM person_name
UNION ALL SELECT 'person_address', NULL, count(*) FROM person_address
UNION ALL SELECT 'person_attribute', NULL, count(*) FROM person_attribute
UNION ALL SELECT 'patient_identifier', NULL, count(*) FROM patient_identifier
UNION ALL SELECT 'patient_state', NULL, count(*) FROM patient_state
UNION ALL SELECT 'program_workflow_state', NULL, count(*) FROM program_workflow_state
UNION ALL SELECT 'global_property', NULL, count(*) FROM global_property
