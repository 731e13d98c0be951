-- Voided encounters that still have live observations.
SELECT encounter_id, patient_id, encounter_type, e.location_id,
       count(*) AS n_voided, count(DISTINCT concept_id) AS n_concepts
FROM encounter e JOIN obs o USING (encounter_id)
WHERE e.voided <> 0 AND o.voided = 0
GROUP BY ALL
