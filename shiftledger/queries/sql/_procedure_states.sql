-- uses: _pulls, _pulled as _source, _mapped
-- The stored rows as step 0, then each pull's last valid record per procedure, and whether it is written.
WITH pulled AS (
    SELECT company_id, _mapped.* EXCLUDE (record_id, shift_source, date_ok, prescription_ok), step, pull_id
    FROM _pulls JOIN _source USING (pull_id) JOIN _mapped USING (record_id)
    WHERE error_detail IS NULL AND date_ok AND prescription_ok
    QUALIFY row_number() OVER (PARTITION BY pull_id, external_id ORDER BY page_no DESC, pos DESC) = 1
)
SELECT
    *,
    step = 0 OR sync_hash IS DISTINCT
    FROM lag(sync_hash) OVER (PARTITION BY company_id, external_id ORDER BY step) AS is_written
FROM (SELECT *, 0 AS step FROM hospital_procedures UNION ALL BY NAME FROM pulled)
