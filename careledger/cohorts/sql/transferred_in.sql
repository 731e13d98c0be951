-- Treatment enrolments that opened as a transfer during the period.
SELECT patient_id, location_id, min(start_date) AS transferred_on
FROM (${live_states}) JOIN patient USING (patient_id)
WHERE voided = 0 AND location_id IS NOT NULL AND program_id = 2 AND state = 29
  AND start_date::TIMESTAMP = date_enrolled AND start_date BETWEEN DATE '2017-07-21' AND DATE '2018-06-20'
GROUP BY ALL
