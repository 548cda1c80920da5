-- uses: _pulls, _pulled
SELECT
    row_number() OVER (ORDER BY step, page_no, pos) AS staging_id,
    company_id,
    md5(to_json(['procedure_feed', pull_id::TEXT])::TEXT)::UUID::TEXT AS import_id,
    started_at AS staged_at,
    raw_data,
    false AS processed
FROM _pulls JOIN _pulled USING (pull_id)
WHERE error_detail IS NULL
