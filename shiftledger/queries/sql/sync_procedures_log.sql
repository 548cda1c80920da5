-- uses: procedure_change_feed
WITH fetched AS (
    SELECT pull_id, count(*) AS n_fetched, count(*) FILTER (date_ok AND prescription_ok) AS n_valid
    FROM _pulls JOIN _source USING (pull_id) LEFT JOIN _mapped USING (record_id)
    WHERE error_detail IS NULL
    GROUP BY ALL
),
compared AS (
    SELECT pull_id, count(*) AS n_keys, count(*) FILTER (NOT is_written) AS n_unchanged
    FROM _procedure_states GROUP BY ALL
),
written AS (
    SELECT
        pull_id,
        count(*) FILTER (change_type = 'inserted') AS n_inserted,
        count(*) FILTER (change_type = 'updated') AS n_updated
    FROM procedure_change_feed
    GROUP BY ALL
)
SELECT
    pull_id,
    md5(to_json(['procedure_feed', pull_id::TEXT])::TEXT)::UUID::TEXT AS import_id,
    company_id,
    'procedure_feed' AS source_name,
    started_at,
    finished_at,
    if(error_detail IS NULL, 'success', 'error') AS status,
    coalesce(n_fetched, 0) AS records_fetched,
    coalesce(n_inserted, 0) AS records_inserted,
    coalesce(n_updated, 0) AS records_updated,
    coalesce(n_unchanged, 0) AS records_unchanged,
    coalesce(n_valid - n_keys, 0) AS records_duplicates,
    coalesce(n_fetched - n_valid, 0) AS records_errors,
    error_detail,
    finished_at + to_minutes(if(hour(timezone('America/Sao_Paulo', finished_at)) BETWEEN 7 AND 18, 15, 60))
        AS expected_next_run
FROM _pulls LEFT JOIN fetched USING (pull_id) LEFT JOIN compared USING (pull_id) LEFT JOIN written USING (pull_id)
