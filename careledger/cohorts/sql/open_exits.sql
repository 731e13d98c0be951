-- Exit states of the treatment programme that have no end.
SELECT * FROM (${live_states}) WHERE program_id = 2 AND state IN (7, 8, 9, 10) AND end_date IS NULL
