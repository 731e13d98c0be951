-- Pickups and home visits that have a copy with a higher id.
SELECT * EXCLUDE (group_size, keep_id), keep_id AS superseded_by
FROM (${duplicate_members})
WHERE encounter_type IN (18, 21) AND encounter_id < keep_id
