-- uses: parse_timecards, parse_timecards_legacy
SELECT
    report_id,
    row_no,
    work_date,
    CASE WHEN older.nome IS NULL THEN 'gained' WHEN newer.nome IS NULL THEN 'lost' ELSE 'reassigned' END AS difference,
    newer.nome, newer.matricula, newer.departamento,
    older.nome AS legacy_nome, older.matricula AS legacy_matricula, older.departamento AS legacy_departamento
FROM parse_timecards AS newer FULL JOIN parse_timecards_legacy AS older USING (report_id, row_no, work_date)
WHERE (newer.nome, newer.matricula, newer.departamento)
    IS DISTINCT FROM (older.nome, older.matricula, older.departamento)
