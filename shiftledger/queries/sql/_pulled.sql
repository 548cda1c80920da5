-- uses: _page_stops
-- The elements of the pages that each pull reads.
WITH elements AS (
    SELECT pull_id, page_no, unnest(data) AS raw_data, generate_subscripts(data, 1) - 1 AS pos
    FROM (
        SELECT DISTINCT pull_id, feed_pages.page_no, CASE WHEN json_valid(body) THEN body -> '$.data[*]' END AS data
        FROM feed_pages JOIN _page_stops USING (pull_id)
        WHERE feed_pages.page_no BETWEEN 1 AND pages_read
    )
)
SELECT row_number()
    OVER (ORDER BY pull_id, page_no, pos) AS record_id, pull_id, page_no, pos, raw_data::TEXT AS raw_data
FROM elements
