-- Starters per quarter with a pickup in each closed 90-day window.
WITH days AS (
    SELECT DISTINCT patient_id, encounter_datetime::DATE AS day FROM (${live_forms}) WHERE encounter_type = 18
), starters AS (
    SELECT patient_id, min(day) AS first_day, unnest([6, 12, 24, 36]) AS months_after FROM days GROUP BY patient_id
), windows AS (
    SELECT *, (first_day + to_months(months_after))::DATE AS opens FROM starters
), judged AS (
    SELECT *, EXISTS (FROM days d WHERE d.patient_id = w.patient_id AND d.day BETWEEN opens AND opens + 89) AS came
    FROM windows w
    WHERE opens + 89 <= DATE '2018-12-20'
)
SELECT date_trunc('quarter', first_day)::DATE AS cohort, months_after, count(*) AS n_eligible,
       count(*) FILTER (came) AS n_retained, avg(came::INT) AS retention
FROM judged
GROUP BY ALL
