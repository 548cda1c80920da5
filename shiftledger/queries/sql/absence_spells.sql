WITH dates AS (
    SELECT technician_id, work_date, arg_min(status, precedence) AS status
    FROM (SELECT *, list_position(['presente', 'falta', 'afastado', 'ferias', 'ausente'], status) AS precedence
    FROM daily_presence)
    WHERE precedence > 0
    GROUP BY ALL
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY technician_id ORDER BY work_date)
            - row_number() OVER (PARTITION BY technician_id, status ORDER BY work_date) AS spell
    FROM dates
),
spells AS (
    SELECT technician_id, min(work_date) AS first_date, max(work_date) AS last_date, status, count(*) AS n_days
    FROM numbered
    WHERE status != 'presente'
    GROUP BY technician_id, status, spell
)
SELECT spells.*, present.work_date AS returned_on
FROM spells
ASOF LEFT JOIN (FROM dates WHERE status = 'presente') AS present
    ON present.technician_id = spells.technician_id AND last_date < present.work_date
