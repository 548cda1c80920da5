SELECT company_id, import_id FROM staged_records
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY staged_at DESC, staging_id DESC) = 1
