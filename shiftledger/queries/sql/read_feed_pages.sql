WITH pages AS (
    SELECT DISTINCT pull_id, page_no, CASE WHEN json_valid(body) THEN body::JSON END AS envelope
    FROM feed_pages
)
SELECT
    pull_id,
    page_no,
    coalesce(json_type(envelope) = 'OBJECT', false) AS is_object,
    coalesce(try_cast(regexp_extract((envelope -> '$.total')::TEXT, '^-?\d+$') AS BIGINT), 0) AS total,
    coalesce(json_array_length(envelope, '$.data'), 0)::BIGINT AS n_records
FROM pages
