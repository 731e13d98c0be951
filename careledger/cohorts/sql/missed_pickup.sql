-- Patients with an open date 4 to 11 days before the cut-off, who have not left.
SELECT patient_id, location_id, picked_up_at, max(d.due_at) AS due_at,
       (DATE '2018-06-20' - max(d.due_at)::DATE)::INT AS days_late
FROM (${open_due_dates}) d ANTI JOIN (${exited_treatment}) USING (patient_id, location_id)
WHERE DATE '2018-06-20' - d.due_at::DATE BETWEEN 4 AND 11
GROUP BY patient_id, location_id, picked_up_at
