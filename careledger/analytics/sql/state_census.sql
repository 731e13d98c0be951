-- Distinct patients per state in force at each month end.
SELECT month_end, location_id, program_id, state, count(DISTINCT patient_id) AS n_patients
FROM (${live_states})
JOIN (${month_ends}) ON start_date <= month_end AND coalesce(end_date, DATE 'infinity') > month_end
GROUP BY ALL
