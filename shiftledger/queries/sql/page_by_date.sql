SELECT
    company_id,
    external_id,
    procedure_date,
    ((row_number() OVER newest_first - 1) // 500 + 1)::INT AS page_no,
    ((row_number() OVER newest_first - 1) % 500)::INT AS pos,
    count(*) OVER (PARTITION BY company_id) AS total
FROM hospital_procedures
WINDOW newest_first AS (PARTITION BY company_id ORDER BY procedure_date DESC NULLS LAST, external_id)
