-- Every patient record with its first live name, address and identifier.
WITH identifiers AS (
    SELECT patient_id, arg_min(identifier, patient_identifier_id) AS identifier
    FROM patient_identifier WHERE voided = 0
    GROUP BY patient_id
)
SELECT * EXCLUDE (voided)
FROM patient
LEFT JOIN (${first_names}) USING (patient_id)
LEFT JOIN (${home_addresses}) USING (patient_id)
LEFT JOIN identifiers USING (patient_id)
