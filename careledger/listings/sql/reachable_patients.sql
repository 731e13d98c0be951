-- Whether each live patient has a phone.
SELECT patient_id, if(count(phone) > 0, 'SIM', 'NAO') AS has_phone FROM (${phones_to_try}) GROUP BY patient_id
