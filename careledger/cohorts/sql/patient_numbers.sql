-- Live patient numbers in the form in which they are compared.
SELECT patient_id, upper(rtrim(identifier, ' ')) AS identifier, date_created
FROM patient_identifier
WHERE voided = 0 AND identifier_type = 2
