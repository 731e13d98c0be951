-- Visits that have not been voided.
SELECT * FROM visit WHERE voided = 0
