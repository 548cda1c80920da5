-- uses: _day_rows
SELECT report_id, row_no, work_date, status, entrada, saida, horas_trabalhadas_min, extra_min
FROM _day_rows
WHERE work_date IS NOT NULL
