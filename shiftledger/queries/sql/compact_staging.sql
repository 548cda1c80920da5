-- uses: _staged as _source, _fields
WITH marked AS (
    SELECT
        staged.*,
        texts['id'] AS external_id,
        external_id IS NULL OR staged.raw_data IS DISTINCT FROM lag(staged.raw_data) OVER in_order AS is_kept
    FROM staged_records AS staged LEFT JOIN _fields ON record_id = staging_id
    WINDOW in_order AS (PARTITION BY company_id, texts['id'] ORDER BY staged_at, staging_id)
),
numbered AS (
    SELECT *, count(*) FILTER (is_kept)
        OVER (PARTITION BY company_id, external_id ORDER BY staged_at, staging_id) AS stretch
    FROM marked
)
SELECT * EXCLUDE (is_kept, stretch), count(*) OVER repeats AS n_copies, max(staged_at) OVER repeats AS last_staged_at
FROM numbered
WINDOW repeats AS (PARTITION BY company_id, external_id, stretch)
QUALIFY is_kept
