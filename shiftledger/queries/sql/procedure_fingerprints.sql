-- uses: _staged as _source, _mapped
SELECT record_id AS staging_id, sync_hash FROM _mapped
