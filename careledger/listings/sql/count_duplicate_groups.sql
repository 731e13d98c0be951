-- How many such groups there are.
SELECT count(*) AS n_groups FROM (${duplicate_form_groups})
