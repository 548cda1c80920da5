-- uses: _staged as _source, _mapped
SELECT record_id AS staging_id, procedure_date, date_ok, prescription_date, prescription_ok FROM _mapped
