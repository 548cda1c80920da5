-- uses: _reported_days
WITH clashing AS (
    SELECT *, count(DISTINCT matricula) OVER (PARTITION BY report_id, nome, work_date, shift) > 1 AS is_shared
    FROM _reported_days
    WHERE matricula != ''
    QUALIFY count(DISTINCT matricula) OVER (PARTITION BY report_id, nome) > 1
)
SELECT
    company_id,
    nome,
    count(DISTINCT report_id) AS n_reports,
    list_sort(list(DISTINCT matricula)) AS matriculas,
    count(DISTINCT (work_date, shift)) FILTER (is_shared) AS n_overwritten
FROM clashing
GROUP BY ALL
