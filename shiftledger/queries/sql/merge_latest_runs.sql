-- uses: classify_changes
WITH written AS (
    SELECT company_id, external_id, import_id FROM classify_changes WHERE change_type != 'unchanged'
)
SELECT * FROM hospital_procedures ANTI JOIN written USING (company_id, external_id)
UNION ALL BY NAME
SELECT * EXCLUDE (staging_id, import_id, staged_at, n_copies, sighting_no)
FROM _sightings SEMI JOIN written USING (company_id, external_id, import_id)
