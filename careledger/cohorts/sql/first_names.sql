-- Each person's live name with the lowest id.
SELECT DISTINCT ON (person_id) person_id AS patient_id, given_name, middle_name, family_name
FROM person_name WHERE voided = 0
ORDER BY person_id, person_name_id
