SELECT staging_id AS record_id, raw_data FROM staged_records
