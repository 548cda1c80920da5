-- uses: _day_rows, timecard_labels
WITH blocks AS (
    SELECT
        report_id,
        first_row,
        count(*) AS n_days,
        row_number() OVER in_order AS block_no,
        lag(max(row_no)) OVER in_order AS previous_end
    FROM _day_rows
    GROUP BY report_id, first_row
    WINDOW in_order AS (PARTITION BY report_id ORDER BY first_row)
)
SELECT
    blocks.report_id,
    block_no::INT AS block_no,
    first_row,
    n_days,
    first(field_value ORDER BY row_no) FILTER (field_name = 'nome' AND field_value IS NOT NULL) AS nome,
    last(field_value ORDER BY row_no) FILTER (field_name = 'matricula') AS matricula,
    last(field_value ORDER BY row_no) FILTER (field_name = 'funcao') AS funcao,
    last(field_value ORDER BY row_no) FILTER (field_name = 'departamento') AS departamento
FROM blocks
LEFT JOIN timecard_labels AS labelled
    ON labelled.report_id = blocks.report_id
        AND row_no BETWEEN greatest(first_row - 10, previous_end + 1) AND first_row - 1
GROUP BY ALL
