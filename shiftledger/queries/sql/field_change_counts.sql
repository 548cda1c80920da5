-- uses: _sighted_fields
SELECT
    company_id,
    field_name,
    count(*) AS n_changes,
    count(*) FILTER (later.sync_hash = earlier.sync_hash) AS n_silent,
    count(DISTINCT external_id) AS n_procedures
FROM _sighted_fields AS later
JOIN (SELECT * REPLACE (sighting_no + 1 AS sighting_no) FROM _sighted_fields) AS earlier
    USING (company_id, external_id, field_name, sighting_no)
WHERE later.value IS DISTINCT FROM earlier.value
GROUP BY ALL
