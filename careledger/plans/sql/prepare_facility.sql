-- What preparing the whole input as facility 410 changes and finds.
WITH superseded AS (${superseded_encounters})
SELECT 'property' AS section, 'metadata.hfc=200693' AS item, 1::BIGINT AS n
UNION ALL SELECT 'property', 'metadata.dateToImportTo=2018-12-20', 1
UNION ALL SELECT 'relocated', 'obs', count(*) FROM obs WHERE location_id IS DISTINCT FROM 410
UNION ALL SELECT 'relocated', 'encounter', count(*) FROM encounter WHERE location_id IS DISTINCT FROM 410
UNION ALL SELECT 'relocated', 'visit', count(*) FROM visit WHERE location_id IS DISTINCT FROM 410
UNION ALL SELECT 'relocated', 'patient_program', count(*) FROM patient_program WHERE location_id IS DISTINCT FROM 410
UNION ALL SELECT 'voided', 'encounter', count(*) FROM superseded
UNION ALL SELECT 'voided', 'obs', count(*) FROM obs SEMI JOIN superseded USING (encounter_id) WHERE voided = 0
UNION ALL SELECT DISTINCT 'duplicate_identifier', identifier, n_rows FROM (${duplicate_identifiers})
