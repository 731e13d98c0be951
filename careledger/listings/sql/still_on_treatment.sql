-- Members of the treatment programme without an open exit.
SELECT patient_id, location_id, enrolled_at
FROM (${program_members}) ANTI JOIN (${exited_treatment}) USING (patient_id, location_id)
WHERE program_id = 2 AND enrolled_at <= TIMESTAMP '2018-06-20'
