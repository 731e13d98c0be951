-- Live addresses under descriptive column names.
SELECT person_address_id, person_id AS patient_id, state_province AS province, county_district AS district,
       address2 AS administrative_post, address6 AS locality, address5 AS neighbourhood, address1 AS landmark
FROM person_address
WHERE voided = 0
