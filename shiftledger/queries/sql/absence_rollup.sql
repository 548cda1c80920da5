SELECT
    (3 - grouping(month_start) - grouping(departamento) - grouping(shift))::INT AS detail_level,
    company_id, month_start, departamento, shift,
    count(*) AS n_rows,
    count(DISTINCT technician_id) AS n_technicians,
    count(*) FILTER (status = 'presente') AS n_presente,
    count(*) FILTER (status = 'falta') AS n_falta,
    n_falta / nullif(n_presente + n_falta, 0) AS absence_rate,
    coalesce(sum(extra_min), 0)::BIGINT AS overtime_min
FROM (SELECT *, date_trunc('month', work_date)::DATE AS month_start FROM daily_presence)
GROUP BY company_id, ROLLUP (month_start, departamento, shift)
