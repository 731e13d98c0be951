-- New starts who were not transferred in, and late patients, with their contact details.
WITH calls AS (
    SELECT patient_id, location_id, false AS is_late, picked_up_at AS last_date, next_consultation AS next_date,
           evidence_at IS NOT NULL AS is_pregnant
    FROM (${new_treatment_cohort})
    LEFT JOIN (${last_pickup}) USING (patient_id, location_id)
    LEFT JOIN (${last_followup}) USING (patient_id, location_id)
    LEFT JOIN (${pregnancy_evidence}) USING (patient_id, location_id)
    WHERE NOT transferred_in
    UNION ALL
    SELECT patient_id, location_id, true, picked_up_at, due_at, false FROM (${missed_pickup})
)
SELECT location_id, patient_id, identifier AS nid, '' AS owner_name,
       concat(given_name, ' ', middle_name) AS nome, coalesce(family_name, '') AS apelido,
       gender AS genero, birthdate AS data_do_nacimento,
       strftime(last_date, '%d/%m/%Y') AS data_ultima_consulta,
       strftime(next_date, '%d/%m/%Y') AS data_proxima_consulta,
       children AS filhos, if(is_pregnant, 'TRUE', '') AS gravida, 'tarv' AS estado_tarv, phone AS telefone,
       if(is_late, county_district, state_province) AS provincia, if(is_late, address2, county_district) AS distrito,
       address5 AS bairro, address1 AS celula, if(is_late, '1', '0') AS a_faltar
FROM calls
JOIN (${patient_demographics}) USING (patient_id)
LEFT JOIN (${children_count}) USING (patient_id, location_id)
