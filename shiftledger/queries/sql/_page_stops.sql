-- uses: read_feed_pages
-- For each pull, the page at which reading ends, why, and how many pages and records it has taken by then.
WITH requested AS (
    SELECT
        pull_id,
        coalesce(page_length, 500) AS page_length,
        unnest(range(1, 2 + (SELECT count(*) FROM read_feed_pages p WHERE p.pull_id = feed_pulls.pull_id))) AS page_no
    FROM feed_pulls
),
judged AS (
    SELECT
        pull_id,
        page_no,
        page_no - (coalesce(n_records, 0) = 0)::INT AS pages_read,
        coalesce(sum(n_records) OVER reading, 0)::BIGINT AS records_collected,
        first(CASE WHEN is_object THEN total END) OVER reading AS declared_total,
        CASE
            WHEN is_object IS NULL THEN 'missing_page'
            WHEN NOT is_object THEN 'not_object'
            WHEN n_records = 0 THEN 'empty_page'
            WHEN records_collected >= declared_total THEN 'total_reached'
            WHEN n_records < page_length THEN 'short_page'
        END AS stop_reason
    FROM requested LEFT JOIN read_feed_pages USING (pull_id, page_no)
    WINDOW reading AS (PARTITION BY pull_id ORDER BY page_no)
)
SELECT * FROM judged
WHERE stop_reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pull_id ORDER BY page_no) = 1
