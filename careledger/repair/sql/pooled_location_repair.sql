-- Event rows by facility once missing ones have been filled from the encounter or the patient's home.
WITH homes AS (
    SELECT patient_id, location_id AS home
    FROM encounter WHERE voided = 0 AND location_id IS NOT NULL
    GROUP BY patient_id, location_id
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY count(*) DESC, location_id) = 1
), events AS (
    SELECT 'encounter' AS table_name, location_id AS stored, home AS filling
    FROM encounter LEFT JOIN homes USING (patient_id)
    UNION ALL SELECT 'visit', location_id, home FROM visit LEFT JOIN homes USING (patient_id)
    UNION ALL SELECT 'patient_program', location_id, home FROM patient_program LEFT JOIN homes USING (patient_id)
    UNION ALL
    SELECT 'obs', o.location_id, coalesce(e.location_id, of_form.home, own.home)
    FROM obs o
    LEFT JOIN encounter e USING (encounter_id)
    LEFT JOIN homes of_form ON of_form.patient_id = e.patient_id
    LEFT JOIN homes own ON own.patient_id = o.person_id
)
SELECT table_name, coalesce(stored, filling) AS location_id, count(*) AS n_rows,
       count(filling) FILTER (stored IS NULL) AS n_filled
FROM events
GROUP BY ALL
