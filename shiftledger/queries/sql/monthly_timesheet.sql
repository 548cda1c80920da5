SELECT
    daily_presence.company_id,
    technician_id,
    date_trunc('month', work_date)::DATE AS month_start,
    technician_name,
    count(DISTINCT work_date) FILTER (status = 'presente') AS days_presente,
    count(DISTINCT work_date) FILTER (status = 'folga') AS days_folga,
    count(DISTINCT work_date) FILTER (status = 'falta') AS days_falta,
    count(DISTINCT work_date) FILTER (status = 'ferias') AS days_ferias,
    count(DISTINCT work_date) FILTER (status = 'afastado') AS days_afastado,
    count(DISTINCT work_date) FILTER (status = 'ausente') AS days_ausente,
    count(*) FILTER (status = 'presente' AND shift = 'noite') AS night_shifts,
    count(*) FILTER (status = 'presente' AND (entrada IS NULL OR saida IS NULL)) AS incomplete_shifts,
    coalesce(sum(horas_trabalhadas_min), 0)::BIGINT AS worked_min,
    coalesce(sum(extra_min), 0)::BIGINT AS overtime_min
FROM daily_presence LEFT JOIN technicians USING (technician_id)
GROUP BY ALL
