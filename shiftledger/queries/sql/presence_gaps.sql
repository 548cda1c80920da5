WITH calendar AS (
    SELECT technician_id, unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY))::DATE AS work_date
    FROM daily_presence
    GROUP BY technician_id
),
uncovered AS (
    SELECT *, work_date - row_number() OVER (PARTITION BY technician_id ORDER BY work_date)::INT AS gap
    FROM calendar ANTI JOIN daily_presence USING (technician_id, work_date)
)
SELECT technician_id, min(work_date) AS gap_start, max(work_date) AS gap_end, count(*) AS n_days
FROM uncovered
GROUP BY technician_id, gap
