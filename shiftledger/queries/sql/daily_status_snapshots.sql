-- uses: _sightings
WITH dates AS (
    SELECT DISTINCT company_id, timezone('America/Sao_Paulo', staged_at)::DATE AS snapshot_date FROM staged_records
),
standing AS (
    SELECT company_id, snapshot_date, status, validated
    FROM dates JOIN _sightings USING (company_id)
    WHERE timezone('America/Sao_Paulo', staged_at)::DATE <= snapshot_date
    QUALIFY sighting_no = max(sighting_no) OVER (PARTITION BY company_id, snapshot_date, external_id)
)
SELECT company_id, snapshot_date, status, count(*) AS n_procedures, count(*) FILTER (validated) AS n_validated
FROM standing
GROUP BY ALL
