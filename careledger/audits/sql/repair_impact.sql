-- Open due dates from the stored tables beside those from tables without the superseded pickups.
WITH superseded AS (SELECT encounter_id FROM (${superseded_encounters}) WHERE encounter_type = 18),
kept_encounter AS (FROM encounter ANTI JOIN superseded USING (encounter_id)),
kept_obs AS (FROM obs ANTI JOIN superseded USING (encounter_id)),
repaired AS (
    WITH encounter AS (FROM kept_encounter), obs AS (FROM kept_obs)
    SELECT * FROM (${open_due_dates})
), dates AS (
    SELECT *, DATE '2018-06-20' - due_at::DATE BETWEEN 4 AND 11 AS is_late
    FROM (SELECT *, false AS is_after FROM (${open_due_dates}) UNION ALL SELECT *, true FROM repaired)
)
SELECT patient_id, location_id,
       max(due_at) FILTER (NOT is_after) AS due_before, max(due_at) FILTER (is_after) AS due_after,
       bool_or(is_late AND NOT is_after) AS late_before, bool_or(is_late AND is_after) AS late_after
FROM dates
GROUP BY ALL
