-- Ages to the nearest year of 365 days.
SELECT patient_id, gender, birthdate, round((DATE '2018-12-20' - birthdate) / 365)::INT AS age
FROM patient
WHERE voided = 0
