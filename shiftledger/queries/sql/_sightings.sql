-- uses: map_procedures
-- The last valid record of each procedure in each run, with all its columns.
SELECT *, row_number() OVER (PARTITION BY company_id, external_id ORDER BY staged_at, staging_id) AS sighting_no
FROM (
    SELECT mapped.*, import_id, staged_at, count(*) OVER copies AS n_copies
    FROM map_procedures AS mapped JOIN staged_records USING (staging_id)
    WINDOW copies AS (PARTITION BY mapped.company_id, import_id, external_id)
    QUALIFY staging_id = max(staging_id) OVER copies
)
