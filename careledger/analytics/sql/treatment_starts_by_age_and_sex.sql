-- The period's starts per month, with subtotals over facility, sex and age band.
WITH starts AS (
    SELECT date_trunc('month', started_at)::DATE AS start_month, location_id,
           if(upper(gender) IN ('F', 'M'), upper(gender), 'unknown') AS own_sex,
           round((started_at::DATE - birthdate) / 365) AS age,
           CASE WHEN birthdate IS NULL OR birthdate > started_at::DATE THEN 'unknown'
                WHEN age < 15 THEN '0-14' WHEN age < 25 THEN '15-24' ELSE '25+' END AS own_band
    FROM (${new_treatment_cohort}) JOIN patient USING (patient_id)
)
SELECT start_month, location_id, coalesce(own_sex, 'all') AS sex, coalesce(own_band, 'all') AS age_band,
       count(*) AS n_starts
FROM starts
GROUP BY start_month, CUBE (location_id, own_sex, own_band)
