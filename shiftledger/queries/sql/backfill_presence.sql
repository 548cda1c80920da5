-- uses: upsert_technicians
WITH incoming AS (
    SELECT days.*, technician_id, 'timeclock' AS fonte
    FROM _reported_days AS days
    JOIN upsert_technicians AS known ON known.company_id = days.company_id AND technician_name = nome
),
merged AS (
    SELECT
        * EXCLUDE (company_id),
        CASE
            WHEN report_id IS NULL THEN 'kept'
            WHEN bool_or(report_id IS NULL) OVER (PARTITION BY technician_id, work_date, shift) THEN 'updated'
            ELSE 'inserted'
        END AS outcome
    FROM (FROM daily_presence UNION ALL BY NAME FROM incoming)
    QUALIFY row_number() OVER (
        PARTITION BY technician_id, work_date, shift ORDER BY downloaded_at DESC NULLS LAST, report_id DESC, row_no DESC
    ) = 1
)
SELECT
    company_id, technician_name, work_date, shift, technician_id, status, entrada, saida,
    horas_trabalhadas_min, extra_min, matricula, departamento, fonte, registered_by, outcome
FROM merged JOIN upsert_technicians USING (technician_id)
