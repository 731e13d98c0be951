-- One facility's register.
SELECT * EXCLUDE (location_id) FROM (${care_register_all_facilities}) WHERE location_id = 212
