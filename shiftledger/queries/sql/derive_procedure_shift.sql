-- uses: _staged as _source, _mapped
SELECT record_id AS staging_id, work_shift, shift_source FROM _mapped
