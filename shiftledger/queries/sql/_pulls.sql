-- uses: resolve_tenants
-- Each pull with its tenant, its error and its place in the order of application.
SELECT
    pull_id, company_id, started_at, finished_at,
    coalesce(fetch_error, problem) AS error_detail,
    row_number() OVER (ORDER BY started_at, pull_id) AS step
FROM feed_pulls JOIN resolve_tenants ON source_name = 'procedure_feed' AND run_id = pull_id
