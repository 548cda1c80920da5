WITH shifts AS (
    SELECT
        *,
        work_date + try_cast(entrada AS TIME) AS started_at,
        work_date + (saida < entrada)::INT + try_cast(saida AS TIME) AS ended_at
    FROM daily_presence
    WHERE status = 'presente' AND regexp_full_match(entrada || '-' || saida || '-', '(([01]\d|2[0-3]):[0-5]\d-){2}')
)
SELECT
    technician_id, work_date, shift, started_at,
    max(ended_at) OVER (
        PARTITION BY technician_id ORDER BY started_at, shift ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_end,
    date_diff('minute', previous_end, started_at) AS rest_min
FROM shifts
QUALIFY rest_min < 660
