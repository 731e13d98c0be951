-- Confirmed care-book entries of labelled patients who are not enrolled in treatment there.
WITH members AS (
    SELECT patient_id, location_id, bool_or(program_id = 1) AS in_care, bool_or(program_id = 2) AS treated
    FROM (${program_members})
    GROUP BY ALL
)
SELECT location_id, patient_id, identifier AS nid,
       concat(given_name, ' ', middle_name, ' ', family_name) AS nomecompleto, gender,
       round((DATE '2018-12-20' - birthdate) / 365)::INT AS idade_actual,
       county_district AS distrito, address2 AS padministrativo, address6 AS localidade, address5 AS bairro,
       address1 AS pontoreferencia, registered_at AS data_inicio,
       if(in_care, 'SIM', 'NAO') AS registado_progr_pre_tarv, 'NAO' AS registado_progr_tarv,
       if(recorded_at IS NOT NULL, 'SIM', 'NAO') AS iniciou_tarv, tipo_saida
FROM (${confirmed_registrations})
JOIN (${leading_labels}) USING (patient_id)
JOIN (${patient_profiles}) USING (patient_id)
LEFT JOIN members USING (patient_id, location_id)
LEFT JOIN (${recorded_treatment_start}) USING (patient_id, location_id)
WHERE treated IS NOT true
