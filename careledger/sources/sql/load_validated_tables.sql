-- Rows of the five dated tables by the first test that they fail.
WITH events AS (
    SELECT 'encounter' AS table_name, encounter_datetime AS began, NULL::TIMESTAMP AS ended, location_id FROM encounter
    UNION ALL SELECT 'obs', obs_datetime, NULL, location_id FROM obs
    UNION ALL SELECT 'visit', date_started, date_stopped, location_id FROM visit
    UNION ALL SELECT 'patient_program', date_enrolled, date_completed, location_id FROM patient_program
    UNION ALL SELECT 'patient_state', start_date, end_date, 0 FROM patient_state
)
SELECT table_name,
       CASE WHEN began IS NULL THEN 'no_time'
            WHEN began < TIMESTAMP '1990-01-01' OR began >= TIMESTAMP '2019-07-01' THEN 'bad_time'
            WHEN ended::DATE < began::DATE THEN 'ends_early'
            WHEN location_id IS NULL THEN 'no_location'
            ELSE 'accepted' END AS outcome,
       count(*) AS n_rows
FROM events
GROUP BY ALL
