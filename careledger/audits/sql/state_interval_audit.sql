-- Each live state once per problem that it has.
WITH states AS (
    SELECT *, lead(start_date) OVER (
        PARTITION BY patient_program_id, start_date IS NULL ORDER BY start_date, patient_state_id
    ) AS next_start
    FROM (${live_states})
), problems AS (
    SELECT *, 'no_start' AS problem FROM states WHERE start_date IS NULL
    UNION ALL SELECT *, 'backwards' FROM states WHERE end_date < start_date
    UNION ALL SELECT *, 'before_enrolment' FROM states WHERE start_date < date_enrolled::DATE
    UNION ALL SELECT *, 'overlap' FROM states WHERE coalesce(end_date, DATE 'infinity') > next_start
    UNION ALL SELECT *, 'gap' FROM states WHERE end_date < next_start
    UNION ALL
    SELECT *, 'foreign_state'
    FROM states s
    ANTI JOIN program_workflow_state w ON w.program_workflow_state_id = state AND w.program_id = s.program_id
)
SELECT patient_state_id, problem, patient_program_id, patient_id FROM problems
