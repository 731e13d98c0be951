-- Kaplan-Meier estimates of the time to the first gap of over 120 days.
WITH days AS (
    SELECT patient_id, encounter_datetime::DATE AS day,
           lead(day, 1, DATE '2018-12-20') OVER (PARTITION BY patient_id ORDER BY day) - day AS gap
    FROM (${live_forms})
    WHERE encounter_type = 18 AND encounter_datetime::DATE <= DATE '2018-12-20'
    GROUP BY patient_id, day
), patients AS (
    SELECT if(upper(gender) IN ('F', 'M'), upper(gender), 'unknown') AS sex, bool_or(gap > 120) AS dropped,
           (coalesce(min(day + 120) FILTER (gap > 120), DATE '2018-12-20') - min(day))::INT AS duration_days
    FROM days JOIN patient USING (patient_id)
    GROUP BY patient_id, gender
    HAVING min(day) >= DATE '2010-09-21'
), dropouts AS (
    SELECT sex, duration_days, count(*) AS n_dropouts FROM patients WHERE dropped GROUP BY ALL
), steps AS (
    SELECT *, (SELECT count(*) FROM patients p WHERE p.sex = d.sex AND p.duration_days >= d.duration_days) AS n_at_risk
    FROM dropouts d
)
SELECT sex, duration_days, n_at_risk, n_dropouts,
       product(1 - n_dropouts / n_at_risk) OVER (PARTITION BY sex ORDER BY duration_days) AS survival
FROM steps
