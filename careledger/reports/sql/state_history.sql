-- All states of pre-treatment enrolments.
SELECT * FROM (${recorded_states}) WHERE program_id = 1
