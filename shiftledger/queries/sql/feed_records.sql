-- uses: _pulled as _source, _fields
SELECT
    pull_id,
    page_no,
    pos::INT AS pos,
    row_number() OVER (PARTITION BY pull_id ORDER BY page_no, pos) AS arrival_no,
    texts['id'] AS external_id,
    _source.raw_data
FROM _source LEFT JOIN _fields USING (record_id)
