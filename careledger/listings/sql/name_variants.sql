-- Live names without nulls.
SELECT person_name_id, person_id, coalesce(given_name, '') AS given_name, coalesce(middle_name, '') AS middle_name,
       coalesce(family_name, '') AS family_name
FROM person_name
WHERE voided = 0
