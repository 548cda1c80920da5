-- Every distinct day row with its block and its values. Lists count from 1, so cell 0 is at index 1.
WITH days AS (
    SELECT DISTINCT *, regexp_extract(cells[1].text, '^[\s\pZ\v\x85]*(\d\d/\d\d/\d{4})', 1) AS date_text
    FROM timecard_rows
    WHERE cells[1].kind = 'text' AND date_text != ''
),
measured AS (
    SELECT
        *,
        row_no - row_number() OVER (PARTITION BY report_id ORDER BY row_no) AS run,
        [CASE WHEN cell.kind = 'duration' AND cell.seconds >= 0 THEN cell.seconds // 60 END
            FOR cell IN cells] AS minutes,
        [minute % 1440 FOR minute IN minutes] AS clocks,
        coalesce(clocks[7], clocks[5], clocks[3]) AS last_exit
    FROM days
)
SELECT
    report_id,
    row_no,
    min(row_no) OVER (PARTITION BY report_id, run) AS first_row,
    date_text,
    clocks,
    last_exit,
    CASE WHEN date_text NOT LIKE '%0000' THEN try_strptime(date_text, '%d/%m/%Y')::DATE END AS work_date,
    CASE
        WHEN cells[2].kind = 'duration' AND cells[2].seconds IS NOT NULL THEN 'presente'
        WHEN cells[2].kind IS DISTINCT FROM 'text' THEN 'ausente'
        ELSE CASE upper(regexp_replace(cells[2].text, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'))
            WHEN 'FOLGA' THEN 'folga'
            WHEN 'FALTA' THEN 'falta'
            WHEN 'FÉRIAS' THEN 'ferias'
            WHEN 'FERIAS' THEN 'ferias'
            WHEN 'INSS' THEN 'afastado'
            WHEN 'AFASTADO' THEN 'afastado'
            ELSE 'ausente'
        END
    END AS status,
    printf('%02d:%02d', clocks[2] // 60, clocks[2] % 60) AS entrada,
    printf('%02d:%02d', last_exit // 60, last_exit % 60) AS saida,
    CASE WHEN last_exit - clocks[2] < 60 THEN 0 ELSE last_exit - clocks[2] - 60 END AS horas_trabalhadas_min,
    nullif(list_sum(minutes[9:11]), 0)::BIGINT AS extra_min
FROM measured
