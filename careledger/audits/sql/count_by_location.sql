-- Encounters per facility.
SELECT location_id, count(*) AS n_encounters FROM encounter GROUP BY ALL
