-- uses: _timed_assignments
SELECT
    company_id,
    name_key,
    date_trunc('month', procedure_date)::DATE AS month_start,
    count(*) AS n_procedures,
    count(*) FILTER (slot_no = 1) AS n_as_first,
    count(DISTINCT hospital_name) FILTER (hospital_name != '') AS n_hospitals,
    coalesce(sum(duration_min) FILTER (ended_at IS NOT NULL), 0)::BIGINT AS procedure_min,
    coalesce(list_unique(flatten(list(range(started_at, ended_at, INTERVAL 1 MINUTE)))), 0)::BIGINT AS busy_min
FROM _timed_assignments
WHERE procedure_date IS NOT NULL
GROUP BY ALL
