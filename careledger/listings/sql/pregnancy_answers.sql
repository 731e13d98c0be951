-- Live answers that point to a pregnancy.
SELECT person_id, encounter_id, concept_id, obs_datetime
FROM obs
WHERE voided = 0 AND (concept_id IN (1279, 1600) OR (concept_id = 1982 AND value_coded = 44))
