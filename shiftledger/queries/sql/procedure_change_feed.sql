-- uses: _procedure_states
SELECT
    pull_id,
    external_id,
    states.company_id,
    started_at AS changed_at,
    if(row_number() OVER in_order = 1, 'inserted', 'updated') AS change_type,
    lag(sync_hash) OVER in_order AS old_hash,
    sync_hash AS new_hash,
    lag(status) OVER in_order AS old_status,
    status AS new_status
FROM _procedure_states AS states LEFT JOIN feed_pulls USING (pull_id)
WHERE is_written
WINDOW in_order AS (PARTITION BY states.company_id, external_id ORDER BY step)
QUALIFY step > 0
