-- The groups to which duplicate pickups and home visits belong.
SELECT DISTINCT patient_id, encounter_type, encounter_datetime, group_size
FROM (${duplicate_members})
WHERE encounter_type IN (18, 21)
