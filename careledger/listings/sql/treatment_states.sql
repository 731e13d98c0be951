-- All states of treatment enrolments.
SELECT * FROM (${recorded_states}) WHERE program_id = 2
