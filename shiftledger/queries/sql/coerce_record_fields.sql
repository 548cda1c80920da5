-- uses: _staged as _source, _mapped
SELECT record_id AS staging_id, external_id, bed, hospital_name, interrupted, patient_new, validated, classification
FROM _mapped
