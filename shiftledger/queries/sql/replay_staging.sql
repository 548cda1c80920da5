-- uses: _sightings
WITH states AS (
    SELECT *, 0 AS sighting_no FROM hospital_procedures
    UNION ALL BY NAME
    SELECT * EXCLUDE (staging_id, import_id, staged_at, n_copies) FROM _sightings
),
writes AS (
    SELECT * FROM states
    QUALIFY sighting_no = 0
        OR sync_hash IS DISTINCT FROM lag(sync_hash) OVER (PARTITION BY company_id, external_id ORDER BY sighting_no)
)
SELECT * EXCLUDE (sighting_no) FROM writes
QUALIFY sighting_no = max(sighting_no) OVER (PARTITION BY company_id, external_id)
