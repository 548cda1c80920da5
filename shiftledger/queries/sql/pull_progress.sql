-- uses: _page_stops
SELECT
    pull_id,
    (SELECT count(DISTINCT page_no) FROM feed_pages p WHERE p.pull_id = feed_pulls.pull_id) AS pages_landed,
    pages_read,
    records_collected,
    declared_total,
    stop_reason,
    fetch_error IS NULL AND declared_total IS NOT NULL AND records_collected >= declared_total AS is_complete
FROM feed_pulls JOIN _page_stops USING (pull_id)
