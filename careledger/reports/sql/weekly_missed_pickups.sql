-- The late patients at each of 48 Wednesdays, worked out for every cut-off on its own.
WITH cutoffs AS (
    SELECT DATE '2017-07-26' + 7 * week::INT AS cutoff FROM range(48) AS weeks(week)
), latest AS (
    SELECT cutoff, patient_id, location_id, max(encounter_datetime) AS picked_up_at
    FROM (${live_forms}) JOIN cutoffs ON encounter_datetime <= cutoff::TIMESTAMP
    WHERE encounter_type = 18
    GROUP BY ALL
)
SELECT l.cutoff, l.patient_id, l.location_id, l.picked_up_at, max(o.value_datetime) AS due_at
FROM latest l
JOIN obs o ON o.person_id = l.patient_id AND o.location_id = l.location_id AND o.obs_datetime = l.picked_up_at
ANTI JOIN (${open_exits}) x ON x.patient_id = l.patient_id AND x.location_id = l.location_id AND x.start_date <= cutoff
WHERE o.voided = 0 AND o.concept_id = 5096 AND cutoff - o.value_datetime::DATE BETWEEN 4 AND 11
GROUP BY ALL
