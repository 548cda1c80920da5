SELECT
    log_id, company_id, source_name, started_at, records_fetched,
    quantile_disc(records_fetched, 0.5) OVER earlier AS baseline,
    CASE WHEN records_fetched < baseline / 2 THEN 'low' WHEN records_fetched > baseline * 2 THEN 'high' END AS direction
FROM import_logs
WHERE status = 'success'
WINDOW earlier AS (
    PARTITION BY company_id, source_name, date_trunc('month', timezone('America/Sao_Paulo', started_at))
    ORDER BY started_at, log_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER earlier = 5 AND direction IS NOT NULL
