-- Records that reach a lower id through shared numbers and birth dates, with the rows that they hold.
WITH RECURSIVE traits AS (
    SELECT DISTINCT patient_id, identifier, birthdate
    FROM (${patient_numbers}) JOIN patient USING (patient_id)
    WHERE voided = 0 AND regexp_matches(identifier, '[1-9]')
), reached AS (
    SELECT patient_id, patient_id AS other_id FROM traits
    UNION
    SELECT r.patient_id, b.patient_id
    FROM reached r JOIN traits a ON a.patient_id = other_id JOIN traits b USING (identifier, birthdate)
), merged AS (
    SELECT patient_id, min(other_id) AS survivor_id FROM reached WHERE other_id < patient_id GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM encounter e WHERE e.patient_id = m.patient_id) AS n_encounters,
       (SELECT count(*) FROM obs o WHERE o.person_id = m.patient_id) AS n_obs,
       (SELECT count(*) FROM visit v WHERE v.patient_id = m.patient_id) AS n_visits,
       (SELECT count(*) FROM patient_program g WHERE g.patient_id = m.patient_id) AS n_enrolments
FROM merged m
