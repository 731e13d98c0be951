-- All pairs with one birth date whose plain names are at most two edits apart.
WITH named AS (
    SELECT patient_id, birthdate,
           regexp_replace(lower(strip_accents(concat(given_name, family_name))), '[^a-z]', '', 'g') AS name
    FROM patient JOIN (${first_names}) USING (patient_id)
    WHERE voided = 0 AND length(name) >= 4
)
SELECT a.patient_id, b.patient_id AS other_patient_id, birthdate, levenshtein(a.name, b.name)::INT AS distance
FROM named a JOIN named b USING (birthdate)
WHERE a.patient_id < b.patient_id AND distance <= 2
