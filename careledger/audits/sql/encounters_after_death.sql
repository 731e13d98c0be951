-- Encounters other than tracing on days after a patient's first recorded death.
WITH deaths AS (
    SELECT patient_id, min(start_date) AS died_on
    FROM (${live_states}) JOIN program_workflow_state ON program_workflow_state_id = state
    WHERE concept_id = 1366
    GROUP BY ALL
)
SELECT patient_id, died_on, count(*) AS n_encounters, count(*) FILTER (encounter_type = 18) AS n_pickups,
       min(encounter_datetime) AS first_after, max(encounter_datetime) AS last_after
FROM deaths JOIN encounter USING (patient_id)
WHERE voided = 0 AND encounter_type <> 21 AND encounter_datetime::DATE > died_on
GROUP BY ALL
