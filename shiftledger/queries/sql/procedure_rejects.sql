-- uses: _staged as _source, _mapped
SELECT
    staging_id,
    company_id,
    import_id,
    CASE
        WHEN record_id IS NULL THEN 'not_object'
        WHEN NOT date_ok THEN 'bad_date'
        WHEN NOT prescription_ok THEN 'bad_prescription_date'
    END AS reject_reason,
    staged_records.raw_data
FROM staged_records LEFT JOIN _mapped ON record_id = staging_id
WHERE reject_reason IS NOT NULL
