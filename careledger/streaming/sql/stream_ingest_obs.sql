-- Observations by month and outcome of their intake.
SELECT date_trunc('month', obs_datetime)::DATE AS obs_month,
       CASE WHEN value_coded IS NULL AND value_datetime IS NULL AND value_numeric IS NULL AND value_text IS NULL
                THEN 'no_value'
            WHEN obs_datetime::DATE > date_created::DATE THEN 'future'
            WHEN date_created::DATE - obs_datetime::DATE > 30 THEN 'late'
            ELSE 'on_time' END AS outcome,
       count(*) AS n_rows
FROM obs
GROUP BY ALL
