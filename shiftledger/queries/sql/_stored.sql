SELECT (company_id, external_id) AS record_id, raw_data FROM hospital_procedures
