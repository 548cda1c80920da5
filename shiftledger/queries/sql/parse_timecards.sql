-- uses: _judged_days
SELECT
    report_id, row_no, nome, matricula, funcao, departamento,
    work_date, status, entrada, saida, horas_trabalhadas_min, extra_min, shift
FROM _judged_days
WHERE reject_reason IS NULL
