-- The encounter table with superseded copies voided.
SELECT * REPLACE (if(encounter_id IN (SELECT encounter_id FROM (${superseded_encounters})), 1, voided) AS voided)
FROM encounter
