SELECT DISTINCT
    technician_id,
    work_date,
    coalesce(sum(horas_trabalhadas_min) OVER week, 0)::BIGINT AS worked_min_7d,
    coalesce(sum(extra_min) OVER week, 0)::BIGINT AS overtime_min_7d,
    count(DISTINCT work_date) FILTER (status = 'presente') OVER week AS days_present_7d
FROM daily_presence
WINDOW week AS (PARTITION BY technician_id ORDER BY work_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
