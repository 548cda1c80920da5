-- uses: _sightings, _latest_runs
SELECT
    company_id,
    external_id,
    import_id,
    CASE
        WHEN kept.external_id IS NULL THEN 'inserted'
        WHEN kept.sync_hash = seen.sync_hash THEN 'unchanged'
        ELSE 'updated'
    END AS change_type,
    seen.status,
    seen.sync_hash,
    kept.status AS stored_status,
    kept.sync_hash AS stored_hash
FROM _sightings AS seen
JOIN _latest_runs USING (company_id, import_id)
LEFT JOIN hospital_procedures AS kept USING (company_id, external_id)
