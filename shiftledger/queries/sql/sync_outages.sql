WITH runs AS (
    SELECT
        *,
        count(*) FILTER (status = 'success') OVER in_order AS successes,
        lead(finished_at) OVER in_order AS next_finished_at
    FROM import_logs
    WINDOW in_order AS (PARTITION BY company_id, source_name ORDER BY started_at, log_id)
)
SELECT
    first(log_id ORDER BY started_at, log_id) AS first_log_id,
    company_id,
    source_name,
    min(started_at) AS began_at,
    first(error_detail ORDER BY started_at, log_id) AS first_error,
    count(*) AS n_failed,
    last(next_finished_at ORDER BY started_at, log_id) AS recovered_at
FROM runs
WHERE status != 'success'
GROUP BY company_id, source_name, successes
