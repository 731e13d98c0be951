-- Rows of both reports per facility, made from repaired tables that stand in for the stored ones.
WITH superseded AS (${superseded_encounters}),
repaired_encounter AS (${deduplicated_encounters}),
repaired_obs AS (
    SELECT * REPLACE (if(encounter_id IN (SELECT encounter_id FROM superseded), 1, voided) AS voided) FROM obs
), reported AS (
    WITH encounter AS (FROM repaired_encounter), obs AS (FROM repaired_obs)
    SELECT location_id, a_faltar AS kind FROM (${followup_list_all_facilities})
    UNION ALL SELECT location_id, 'in care' FROM (${care_register_all_facilities})
    UNION ALL SELECT location_id, 'voided' FROM superseded
    UNION ALL SELECT location_id, NULL FROM encounter
    UNION ALL SELECT location_id, NULL FROM patient_program
)
SELECT location_id, count(*) FILTER (kind = 'voided') AS n_voided, count(*) FILTER (kind = '0') AS n_new_starts,
       count(*) FILTER (kind = '1') AS n_late, count(*) FILTER (kind = 'in care') AS n_in_care
FROM reported
WHERE location_id IS NOT NULL
GROUP BY ALL
