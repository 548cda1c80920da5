WITH followed AS (
    SELECT
        *,
        lead(started_at) OVER (PARTITION BY company_id, source_name ORDER BY started_at, log_id) AS next_started_at,
        epoch_us(coalesce(next_started_at, max(finished_at) OVER ())) - epoch_us(expected_next_run) AS late_us
    FROM import_logs
)
SELECT log_id, company_id, source_name, expected_next_run, next_started_at, late_us // 1000000 AS late_seconds
FROM followed
WHERE late_us > 300 * 1000000
