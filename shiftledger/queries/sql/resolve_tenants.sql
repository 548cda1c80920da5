WITH runs AS (
    SELECT 'procedure_feed' AS source_name, pull_id AS run_id, company_slug FROM feed_pulls
    UNION ALL
    SELECT 'timeclock', file_id, company_slug FROM timecard_files
)
SELECT
    source_name,
    run_id,
    CASE count(slug) WHEN 1 THEN any_value(companies.company_id) END AS company_id,
    CASE count(slug) WHEN 0 THEN 'unknown_slug' WHEN 1 THEN NULL ELSE 'ambiguous_slug' END AS problem
FROM runs LEFT JOIN companies ON slug = company_slug
GROUP BY source_name, run_id
