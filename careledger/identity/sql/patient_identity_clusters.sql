-- Everyone whom a patient can reach through shared numbers, or shared phones with a shared birth date.
WITH RECURSIVE traits AS (
    SELECT patient_id, 'number ' || identifier AS trait
    FROM (${patient_numbers}) JOIN patient USING (patient_id)
    WHERE voided = 0 AND regexp_matches(identifier, '[1-9]')
    UNION
    SELECT patient_id, 'phone ' || birthdate || ' ' || regexp_replace(phone, '[^0-9]', '', 'g')
    FROM (${recorded_phones}) JOIN patient USING (patient_id)
    WHERE voided = 0 AND regexp_matches(phone, '[1-9]')
), reached AS (
    SELECT patient_id, patient_id AS other_id FROM patient WHERE voided = 0
    UNION
    SELECT r.patient_id, b.patient_id
    FROM reached r JOIN traits a ON a.patient_id = other_id JOIN traits b USING (trait)
)
SELECT patient_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
