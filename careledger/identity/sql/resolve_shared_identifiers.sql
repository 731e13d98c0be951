-- What becomes of each live row of a repeated patient number, once the records of one person have been merged.
WITH numbers AS (
    SELECT patient_identifier_id, coalesce(survivor_id, patient_id) AS patient_id,
           upper(rtrim(identifier, ' ')) AS identifier
    FROM patient_identifier LEFT JOIN (${merge_duplicate_patients}) USING (patient_id)
    WHERE voided = 0 AND identifier_type = 2
), judged AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY identifier) = 1 THEN NULL
                   WHEN NOT regexp_matches(identifier, '[1-9]') THEN 'placeholder'
                   WHEN row_number() OVER oldest_first = 1 THEN 'kept'
                   WHEN patient_id = first_value(patient_id) OVER oldest_first THEN 'repeat'
                   ELSE 'clash' END AS action
    FROM numbers WINDOW oldest_first AS (PARTITION BY identifier ORDER BY patient_identifier_id)
), free AS (
    SELECT min(series) AS series FROM (SELECT unnest(range(1, count(*) + 2)) AS series FROM patient_identifier)
    WHERE series::VARCHAR NOT IN (SELECT regexp_extract(upper(identifier), '^R0*([0-9]+)-', 1) FROM patient_identifier)
), issued AS (
    SELECT patient_id, 'R' || (FROM free) || '-' || row_number() OVER (ORDER BY patient_id) AS new_identifier
    FROM judged GROUP BY patient_id HAVING bool_and(coalesce(action <> 'kept', false))
)
SELECT judged.*, new_identifier IS NOT NULL AS reissued, new_identifier
FROM judged LEFT JOIN issued USING (patient_id)
WHERE action IS NOT NULL
