-- Every dated sign that a patient was on treatment at a facility.
SELECT * FROM (
    SELECT patient_id, location_id, 'plan' AS kind, encounter_datetime AS happened_at
    FROM (${live_answers}) WHERE encounter_type IN (6, 9, 18) AND concept_id = 1255 AND value_coded = 1256
    UNION ALL
    SELECT patient_id, location_id, 'recorded', value_datetime
    FROM (${live_answers}) WHERE encounter_type IN (6, 9, 18) AND concept_id = 1190
    UNION ALL
    SELECT patient_id, location_id, 'enrolled', date_enrolled FROM (${live_enrolments}) WHERE program_id = 2
    UNION ALL
    SELECT patient_id, location_id, 'pickup', encounter_datetime FROM (${live_forms}) WHERE encounter_type = 18
)
WHERE location_id IS NOT NULL AND happened_at IS NOT NULL
