-- Each person's live address with the lowest id.
SELECT DISTINCT ON (person_id)
       person_id AS patient_id, state_province, county_district, address1, address2, address5, address6
FROM person_address WHERE voided = 0
ORDER BY person_id, person_address_id
