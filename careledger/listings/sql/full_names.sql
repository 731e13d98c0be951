-- Each person's three names in one text.
SELECT patient_id, concat(given_name, ' ', middle_name, ' ', family_name) AS full_name FROM (${first_names})
