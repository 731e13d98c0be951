-- One facility's live encounters by the cut-off.
SELECT * FROM encounter WHERE voided = 0 AND location_id = 418 AND encounter_datetime <= TIMESTAMP '2018-06-20'
