-- Each patient's distinct pre-treatment labels, apart from having started treatment.
SELECT DISTINCT patient_id, name FROM (${labelled_states}) WHERE name <> 'INICIAR'
