-- uses: classify_changes, procedure_rejects
WITH fetched AS (
    SELECT company_id, import_id, count(*) AS records_fetched, count(reject_reason) AS records_errors
    FROM staged_records
    JOIN _latest_runs USING (company_id, import_id)
    LEFT JOIN procedure_rejects USING (company_id, import_id, staging_id)
    GROUP BY ALL
)
SELECT
    company_id,
    import_id,
    records_fetched,
    count(*) FILTER (change_type = 'inserted') AS records_inserted,
    count(*) FILTER (change_type = 'updated') AS records_updated,
    count(*) FILTER (change_type = 'unchanged') AS records_unchanged,
    records_fetched - records_errors - count(change_type) AS records_duplicates,
    records_errors
FROM fetched LEFT JOIN classify_changes USING (company_id, import_id)
GROUP BY company_id, import_id, records_fetched, records_errors
