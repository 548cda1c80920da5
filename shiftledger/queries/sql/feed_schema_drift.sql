-- uses: _staged as _source, _fields
WITH objects AS (
    SELECT
        company_id,
        staged_at,
        json_keys(_fields.raw_data) AS sent,
        json_type(_fields.raw_data, '$.*') AS types,
        [key FOR key IN map_keys(texts) IF key != 'classification.name'] AS known
    FROM staged_records JOIN _fields ON record_id = staging_id
)
SELECT
    company_id,
    field_name,
    CASE coalesce(types[list_position(sent, field_name)], '')
        WHEN '' THEN 'missing'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE 'number'
    END AS json_type,
    list_contains(known, field_name) AS is_known,
    count(*) AS n_records,
    min(staged_at) AS first_seen_at,
    max(staged_at) AS last_seen_at
FROM (SELECT *, unnest(list_distinct(sent || known)) AS field_name FROM objects)
GROUP BY ALL
