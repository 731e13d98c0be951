-- Live encounters with a live observation that differs in person, time or facility.
SELECT encounter_id, patient_id, encounter_type, count(*) AS n_obs,
       count(*) FILTER (person_id IS DISTINCT FROM patient_id) AS n_other_person,
       count(*) FILTER (obs_datetime IS DISTINCT FROM encounter_datetime) AS n_other_time,
       count(*) FILTER (o.location_id IS DISTINCT FROM e.location_id) AS n_other_location
FROM encounter e JOIN obs o USING (encounter_id)
WHERE e.voided = 0 AND o.voided = 0
GROUP BY ALL
HAVING n_other_person + n_other_time + n_other_location > 0
