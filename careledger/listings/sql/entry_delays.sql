-- Calendar days from each live encounter to its typing.
SELECT encounter_id, location_id, (date_created::DATE - encounter_datetime::DATE)::INT AS delay_days
FROM encounter
WHERE voided = 0
