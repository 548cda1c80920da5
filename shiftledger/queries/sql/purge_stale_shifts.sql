-- uses: _reported_days
WITH deciding AS (
    SELECT company_id, nome AS technician_name, work_date, report_id, list(shift) AS shifts
    FROM _reported_days
    GROUP BY company_id, nome, work_date, report_id, downloaded_at
    QUALIFY row_number() OVER (PARTITION BY company_id, nome, work_date ORDER BY downloaded_at DESC, report_id DESC) = 1
)
SELECT technician_id, work_date, shift, status, horas_trabalhadas_min, report_id
FROM deciding JOIN technicians USING (company_id, technician_name) JOIN daily_presence USING (technician_id, work_date)
WHERE fonte = 'timeclock' AND NOT list_contains(shifts, shift)
