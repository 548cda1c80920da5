-- uses: _sightings
WITH marked AS (
    SELECT *, sync_hash IS DISTINCT
    FROM lag(sync_hash) OVER (PARTITION BY company_id, external_id ORDER BY sighting_no) AS is_new
    FROM _sightings
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY company_id, external_id ORDER BY sighting_no) AS version_no
    FROM marked
),
versions AS (
    SELECT *, count(*) OVER (PARTITION BY company_id, external_id, version_no) AS n_sightings
    FROM numbered QUALIFY is_new
)
SELECT
    company_id,
    external_id,
    version_no,
    staged_at AS valid_from,
    lead(staged_at) OVER (PARTITION BY company_id, external_id ORDER BY version_no) AS valid_to,
    valid_to IS NULL AS is_current,
    n_sightings, sync_hash, status, technician1, bed, start_time, end_time
FROM versions
