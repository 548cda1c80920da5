-- uses: _stored as _source, _mapped
SELECT
    kept.company_id,
    kept.external_id,
    CASE
        WHEN _mapped.sync_hash IS NULL THEN 'no_raw_data'
        WHEN kept.sync_hash IS NULL THEN 'missing'
        WHEN kept.sync_hash != _mapped.sync_hash THEN 'outdated'
    END AS finding,
    kept.sync_hash AS old_hash,
    _mapped.sync_hash AS new_hash
FROM hospital_procedures AS kept LEFT JOIN _mapped ON record_id = (kept.company_id, kept.external_id)
WHERE finding IS NOT NULL
