-- One facility's call list.
SELECT * EXCLUDE (location_id) FROM (${followup_list_all_facilities}) WHERE location_id = 418
