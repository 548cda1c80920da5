-- uses: procedure_timings
WITH minutes AS (
    SELECT company_id, hospital_name, minute, count(*) AS running
    FROM (
        SELECT company_id, hospital_name, unnest(range(started_at, ended_at, INTERVAL 1 MINUTE)) AS minute
        FROM hospital_procedures JOIN procedure_timings USING (company_id, external_id)
    )
    GROUP BY ALL
)
SELECT
    company_id,
    hospital_name,
    minute::DATE AS load_date,
    max(running) AS peak_procedures,
    first(minute ORDER BY running DESC, minute) AS peak_at,
    sum(running)::BIGINT AS procedure_min
FROM minutes
GROUP BY ALL
