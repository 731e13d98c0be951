-- Windows of 365 days opened by evidence of pregnancy, with the start of treatment and the pickups in each.
WITH RECURSIVE signs AS (
    SELECT e.patient_id, if(o.concept_id = 1600, e.encounter_datetime, o.obs_datetime) AS seen_at
    FROM encounter e JOIN obs o USING (encounter_id)
    WHERE e.voided = 0 AND o.voided = 0 AND e.encounter_type IN (5, 6)
      AND (o.concept_id IN (1279, 1600) OR (o.concept_id = 1982 AND o.value_coded = 44))
    UNION ALL
    SELECT patient_id, date_enrolled FROM patient_program WHERE voided = 0 AND program_id = 8
), evidence AS (
    SELECT DISTINCT patient_id, seen_at::DATE AS seen_on FROM signs
    WHERE seen_at <= TIMESTAMP '2018-06-20' AND patient_id IN (SELECT patient_id FROM patient WHERE voided = 0)
), pregnancies AS (
    SELECT patient_id, min(seen_on) AS opened_on FROM evidence GROUP BY patient_id
    UNION ALL
    SELECT patient_id, min(seen_on) FROM pregnancies JOIN evidence USING (patient_id)
    WHERE seen_on > opened_on + 365
    GROUP BY patient_id
), starts AS (
    SELECT patient_id, min(started_at)::DATE AS started_on FROM (${treatment_start}) GROUP BY patient_id
)
SELECT patient_id, opened_on,
       (SELECT max(seen_on) FROM evidence v WHERE v.patient_id = p.patient_id AND seen_on <= opened_on + 365)
           AS last_evidence_on,
       started_on,
       CASE WHEN started_on < opened_on THEN 'before' WHEN started_on <= opened_on + 365 THEN 'during'
            WHEN started_on IS NOT NULL THEN 'after' ELSE 'none' END AS treatment,
       (SELECT count(DISTINCT encounter_datetime::DATE) FROM encounter e
        WHERE e.patient_id = p.patient_id AND voided = 0 AND encounter_type = 18
          AND encounter_datetime <= TIMESTAMP '2018-06-20'
          AND encounter_datetime::DATE BETWEEN opened_on AND opened_on + 365) AS n_pickup_days
FROM pregnancies p LEFT JOIN starts USING (patient_id)
