-- uses: _judged_days
SELECT
    report_id, row_no, nome, work_date, horas_trabalhadas_min,
    CASE WHEN (last_exit - clocks[2] + 1440) % 1440 < 60 THEN 0
        ELSE (last_exit - clocks[2] + 1440) % 1440 - 60 END AS wrapped_min,
    list_sum([(clocks[entry + 1] - clocks[entry] + 1440) % 1440 FOR entry IN [2, 4, 6]])::BIGINT AS punched_min,
    len([entry FOR entry IN [2, 4, 6] IF (clocks[entry] IS NULL) != (clocks[entry + 1] IS NULL)])::INT AS open_pairs
FROM _judged_days
WHERE reject_reason IS NULL AND status = 'presente'
