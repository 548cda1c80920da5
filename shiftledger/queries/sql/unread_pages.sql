-- uses: _page_stops
SELECT pull_id, pages.page_no, n_records, coalesce(stop_reason, 'unknown_pull') AS reason
FROM read_feed_pages AS pages LEFT JOIN _page_stops USING (pull_id)
WHERE n_records > 0 AND pages.page_no NOT BETWEEN 1 AND coalesce(pages_read, 0)
