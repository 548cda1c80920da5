-- uses: replay_staging, _sighted_fields
WITH in_table AS (
    FROM (SELECT COLUMNS(* EXCLUDE (sync_hash, raw_data))::TEXT FROM replay_staging)
    UNPIVOT INCLUDE NULLS (table_value FOR field_name IN (COLUMNS(* EXCLUDE (company_id, external_id))))
),
at_source AS (
    SELECT * FROM _sighted_fields QUALIFY sighting_no = max(sighting_no) OVER (PARTITION BY company_id, external_id)
)
SELECT company_id, external_id, field_name, table_value, value AS source_value, staging_id
FROM in_table JOIN at_source USING (company_id, external_id, field_name)
WHERE table_value IS DISTINCT FROM value
