-- uses: _reported_days
WITH fields AS (
    FROM (
        SELECT report_id, company_id, downloaded_at, nome, work_date, status, entrada, saida, extra_min::TEXT
            AS extra_min, shift
        FROM _reported_days
        QUALIFY row_no = max(row_no) OVER (PARTITION BY report_id, nome, work_date)
    ) UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (status, entrada, saida, extra_min, shift))
)
SELECT
    report_id, nome, work_date, field_name, company_id,
    lag(report_id) OVER in_order AS previous_report_id,
    lag(new_value) OVER in_order AS old_value,
    new_value
FROM fields
WINDOW in_order AS (PARTITION BY company_id, nome, work_date, field_name ORDER BY downloaded_at, report_id)
QUALIFY previous_report_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
