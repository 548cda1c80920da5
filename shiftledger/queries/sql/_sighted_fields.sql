-- uses: _sightings
-- One row per sighting and descriptive column, with its value as text.
FROM (
    SELECT
        company_id, external_id, staging_id, sighting_no, sync_hash,
        COLUMNS(* EXCLUDE (
            company_id, external_id, staging_id, sighting_no, sync_hash, raw_data, import_id, staged_at, n_copies
        ))::TEXT
    FROM _sightings
) UNPIVOT INCLUDE NULLS (
    value FOR field_name IN (COLUMNS(* EXCLUDE (company_id, external_id, staging_id, sighting_no, sync_hash)))
)
