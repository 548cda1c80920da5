SELECT
    company_id,
    source_name,
    timezone('America/Sao_Paulo', started_at)::DATE AS run_date,
    count(*) AS n_runs,
    count(*) FILTER (status != 'success') AS n_failed,
    sum(records_fetched)::BIGINT AS records_fetched,
    sum(records_inserted)::BIGINT AS records_inserted,
    sum(records_updated)::BIGINT AS records_updated,
    sum(records_unchanged)::BIGINT AS records_unchanged,
    coalesce(
        sum(records_fetched - records_inserted - records_updated - records_unchanged) FILTER (status = 'success'), 0
    )::BIGINT AS records_lost,
    sum(records_inserted + records_updated) / nullif(sum(records_fetched), 0) AS change_rate,
    avg(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS mean_seconds
FROM import_logs
GROUP BY ALL
