-- Last year's monthly rates between states, applied one month after another.
WITH RECURSIVE monthly AS (
    SELECT patient_program_id, location_id, month_end, state
    FROM (${live_states}) JOIN (${month_ends}) ON start_date <= month_end
    WHERE program_id = 2 AND location_id IS NOT NULL AND month_end >= DATE '2017-11-30'
    QUALIFY row_number() OVER (
        PARTITION BY patient_program_id, month_end ORDER BY start_date DESC, patient_state_id DESC
    ) = 1
), rates AS (
    SELECT a.state AS origin, b.state AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS rate
    FROM monthly a
    JOIN monthly b ON a.patient_program_id = b.patient_program_id AND b.month_end = last_day(a.month_end + 1)
    GROUP BY a.state, b.state
), projected AS (
    SELECT location_id, 0 AS months_ahead, state, count(*)::DOUBLE AS expected
    FROM monthly WHERE month_end = DATE '2018-11-30'
    GROUP BY location_id, state
    UNION ALL
    SELECT location_id, months_ahead + 1, coalesce(target, state), sum(expected * coalesce(rate, 1))
    FROM projected LEFT JOIN rates ON origin = state
    WHERE months_ahead < 24
    GROUP BY ALL
)
SELECT * FROM projected WHERE months_ahead > 0 AND expected > 0
