-- Visits, all put at facility 410.
SELECT * REPLACE (410 AS location_id) FROM visit
