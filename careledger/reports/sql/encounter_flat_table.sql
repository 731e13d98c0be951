-- One wide row per live encounter.
SELECT e.encounter_id, patient_id, encounter_type, encounter_datetime, e.location_id,
       max(value_datetime) FILTER (concept_id = 5096) AS next_pickup,
       max(value_datetime) FILTER (concept_id = 1410) AS next_consultation,
       min(value_datetime) FILTER (concept_id = 1190) AS recorded_start,
       max(value_numeric) FILTER (concept_id = 5573 AND NOT isnan(value_numeric)) AS children,
       count(*) FILTER (concept_id = 1255 AND value_coded = 1256) > 0 AS starts_treatment,
       count(*) FILTER (concept_id IN (1279, 1600) OR (concept_id = 1982 AND value_coded = 44)) > 0 AS pregnant,
       count(*) FILTER (concept_id = 6309 AND value_coded = 6307) > 0 AS accepts_contact,
       count(*) FILTER (concept_id = 6263 AND value_coded IN (6259, 6260)) > 0 AS in_care_book,
       count(concept_id) AS n_obs
FROM encounter e LEFT JOIN obs o ON o.encounter_id = e.encounter_id AND o.voided = 0
WHERE e.voided = 0
GROUP BY ALL
