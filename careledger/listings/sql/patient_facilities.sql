-- The facilities at which each patient has events.
SELECT DISTINCT patient_id, location_id FROM (${patient_timeline}) WHERE location_id IS NOT NULL
