-- Pickups after the repair.
SELECT * EXCLUDE (encounter_type) FROM (${repaired_forms}) WHERE encounter_type = 18
