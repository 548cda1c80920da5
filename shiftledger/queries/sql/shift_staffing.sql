-- uses: procedure_timings
WITH both_sides AS (
    SELECT company_id, shift_date AS work_date, work_shift AS any_shift, external_id, started_at
    FROM hospital_procedures JOIN procedure_timings USING (company_id, external_id)
    WHERE shift_date IS NOT NULL
    UNION ALL BY NAME
    SELECT company_id, work_date, shift AS any_shift, technician_id, status FROM daily_presence
)
SELECT
    company_id,
    work_date,
    CASE WHEN any_shift IN ('dia', 'noite') THEN any_shift ELSE 'other' END AS shift,
    count(external_id) AS n_procedures,
    count(started_at) AS n_started,
    count(DISTINCT technician_id) FILTER (status = 'presente') AS n_present,
    count(DISTINCT technician_id) FILTER (status = 'falta') AS n_missing,
    n_started / nullif(n_present, 0) AS started_per_technician
FROM both_sides
GROUP BY company_id, work_date, shift
