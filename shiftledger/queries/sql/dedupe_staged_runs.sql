-- uses: _sightings
SELECT company_id, import_id, external_id, staging_id, staged_at, sync_hash, n_copies, sighting_no FROM _sightings
