SELECT
    'procedure_feed' AS source_name, company_id, external_id AS record_id, procedure_date AS record_date,
    coalesce(work_shift, '') AS shift, status
FROM hospital_procedures
WHERE procedure_date BETWEEN DATE '2024-02-01' AND DATE '2024-03-01'
UNION ALL
SELECT 'timeclock', company_id, technician_id, work_date, shift, status
FROM daily_presence
WHERE work_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-28'
