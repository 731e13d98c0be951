-- Data entry per facility and month of typing.
WITH dated AS (
    SELECT DISTINCT encounter_id, true AS has_date FROM obs
    WHERE voided = 0 AND concept_id = 5096 AND value_datetime IS NOT NULL
), forms AS (
    SELECT *, if(voided = 0, date_created::DATE - encounter_datetime::DATE, NULL) AS delay
    FROM encounter LEFT JOIN dated USING (encounter_id)
)
SELECT location_id, date_trunc('month', date_created)::DATE AS entry_month, count(*) AS n_entered,
       count(*) FILTER (voided <> 0) AS n_voided,
       count(*) FILTER (voided = 0 AND encounter_datetime IS NULL) AS n_no_time,
       count(*) FILTER (voided = 0 AND encounter_type = 18) AS n_pickups,
       count(*) FILTER (voided = 0 AND encounter_type = 18 AND has_date IS NULL) AS n_no_due_date,
       count(*) FILTER (delay < 0) AS n_future, count(*) FILTER (delay > 30) AS n_late,
       median(delay::DOUBLE) FILTER (delay >= 0) AS median_delay
FROM forms
GROUP BY ALL
