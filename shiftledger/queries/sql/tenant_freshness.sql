WITH last_runs AS (
    SELECT *, max(finished_at) FILTER (status = 'success')
        OVER (PARTITION BY company_id, source_name) AS last_success_at,
        max(finished_at) OVER () AS as_of
    FROM import_logs
    QUALIFY row_number() OVER (PARTITION BY company_id, source_name ORDER BY finished_at DESC, log_id DESC) = 1
)
SELECT
    company_id,
    source_name,
    finished_at AS last_run_at,
    last_success_at,
    (epoch_us(as_of) - epoch_us(last_success_at)) // 1000000 AS age_seconds,
    CASE
        WHEN log_id IS NULL THEN 'never_ran'
        WHEN status != 'success' THEN 'failing'
        WHEN expected_next_run + INTERVAL 300 SECONDS < as_of THEN 'overdue'
        ELSE 'ok'
    END AS health
FROM (SELECT company_id, unnest(['procedure_feed', 'timeclock']) AS source_name FROM companies)
LEFT JOIN last_runs USING (company_id, source_name)
