-- uses: _sightings
WITH lags AS (
    SELECT company_id, (timezone('America/Sao_Paulo', staged_at)::DATE - procedure_date)::INT AS lag_days
    FROM _sightings ANTI JOIN hospital_procedures USING (company_id, external_id)
    WHERE sighting_no = 1 AND procedure_date IS NOT NULL
)
SELECT DISTINCT
    company_id,
    lag_days,
    count(*) OVER (PARTITION BY company_id, lag_days) AS n_procedures,
    cume_dist() OVER (PARTITION BY company_id ORDER BY lag_days) AS cumulative_share
FROM lags
