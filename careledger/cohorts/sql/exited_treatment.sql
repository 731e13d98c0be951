-- Each patient's latest open exit at a facility by the cut-off.
SELECT patient_id, location_id, start_date AS exited_on, state
FROM (${open_exits}) JOIN patient USING (patient_id)
WHERE voided = 0 AND location_id IS NOT NULL AND start_date <= DATE '2018-06-20'
QUALIFY row_number() OVER (PARTITION BY patient_id, location_id ORDER BY start_date DESC, patient_state_id DESC) = 1
