-- Changes of state within an enrolment, with the days since the previous change.
WITH stays AS (
    SELECT * FROM (${live_states})
    WHERE start_date IS NOT NULL
    WINDOW history AS (PARTITION BY patient_program_id ORDER BY start_date, patient_state_id)
    QUALIFY state IS DISTINCT FROM lag(state) OVER history
), changes AS (
    SELECT program_id, state AS from_state, lead(state) OVER history AS to_state,
           lead(start_date) OVER history - start_date AS days
    FROM stays
    WINDOW history AS (PARTITION BY patient_program_id ORDER BY start_date, patient_state_id)
)
SELECT program_id, from_state, to_state, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY program_id, from_state) AS share,
       median(days::DOUBLE) AS median_days
FROM changes
WHERE to_state IS NOT NULL
GROUP BY program_id, from_state, to_state
