-- uses: _staged as _source, _mapped
SELECT staging_id, company_id, _mapped.* EXCLUDE (record_id, shift_source, date_ok, prescription_ok)
FROM staged_records JOIN _mapped ON record_id = staging_id
WHERE date_ok AND prescription_ok
