-- The label of each patient that comes first in the register's priority.
SELECT patient_id,
       arg_min(name, list_position(['TRANSFERIDO DE', 'OBITOU', 'TRANSFERIDO PARA', 'ACTIVO NO PROGRAMA'], name))
           AS tipo_saida
FROM (${care_state_labels})
WHERE name <> 'ABANDONO'
GROUP BY ALL
