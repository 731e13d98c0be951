-- Pickup days after which the patient had not come back by four days past the date.
WITH days AS (
    SELECT person_id AS patient_id, obs_datetime::DATE AS pickup_day, max(value_datetime)::DATE AS due_day
    FROM obs WHERE voided = 0 AND concept_id = 5096
    GROUP BY ALL
)
SELECT *, due_day + 4 AS alert_day, lead(pickup_day) OVER (PARTITION BY patient_id ORDER BY pickup_day) AS returned_on
FROM days
QUALIFY due_day > pickup_day AND alert_day <= DATE '2018-12-20' AND (returned_on IS NULL OR returned_on >= alert_day)
