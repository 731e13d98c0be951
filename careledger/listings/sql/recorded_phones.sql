-- Live phone entries that are not blank.
SELECT person_id AS patient_id, value AS phone
FROM person_attribute
WHERE voided = 0 AND person_attribute_type_id = 9 AND regexp_matches(value, '[^ ]')
