-- Each patient's distinct labels in the order of care.
SELECT DISTINCT patient_id, name, label_rank FROM (${ranked_care_states}) ORDER BY patient_id, label_rank
