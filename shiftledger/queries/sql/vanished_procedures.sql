-- uses: replay_staging, _latest_runs
WITH latest AS (
    SELECT company_id, import_id, staged_at, external_id
    FROM staged_records JOIN _latest_runs USING (company_id, import_id) LEFT JOIN _mapped ON record_id = staging_id
),
run_days AS (
    SELECT company_id, import_id, timezone('America/Sao_Paulo', min(staged_at))::DATE AS run_day
    FROM latest GROUP BY ALL
),
last_seen AS (
    SELECT company_id, external_id, max(staged_at) AS last_seen_at FROM _sightings GROUP BY ALL
)
SELECT company_id, external_id, procedure_date, status, import_id, last_seen_at
FROM replay_staging
JOIN run_days USING (company_id)
ANTI JOIN latest USING (company_id, external_id)
LEFT JOIN last_seen USING (company_id, external_id)
WHERE procedure_date BETWEEN date_trunc('month', run_day) AND run_day + 2
