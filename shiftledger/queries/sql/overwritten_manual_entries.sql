-- uses: _reported_days
WITH newest AS (
    SELECT *, nome AS technician_name FROM _reported_days
    QUALIFY row_number() OVER (
        PARTITION BY company_id, nome, work_date, shift ORDER BY downloaded_at DESC, report_id DESC, row_no DESC
    ) = 1
)
SELECT
    technician_id, work_date, shift, registered_by,
    entered.status AS manual_status, entered.entrada AS manual_entrada, entered.saida AS manual_saida,
    report_id, newest.status, newest.entrada, newest.saida
FROM newest
JOIN technicians USING (company_id, technician_name)
JOIN daily_presence AS entered USING (technician_id, work_date, shift)
WHERE fonte = 'manual'
    AND (newest.status, newest.entrada, newest.saida) IS DISTINCT FROM (entered.status, entered.entrada, entered.saida)
