-- Every patient's profile with the phone that sorts first.
SELECT p.*, (SELECT min(phone) FROM (${recorded_phones}) r WHERE r.patient_id = p.patient_id) AS phone
FROM (${patient_profiles}) p
