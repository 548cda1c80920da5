WITH cells AS (
    SELECT report_id, row_no, cells, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
    FROM (SELECT DISTINCT * FROM timecard_rows)
),
labelled AS (
    SELECT *, cells[place + 1] AS neighbour
    FROM cells
    JOIN (
        VALUES ('nome', 'Nome'), ('matricula', 'Identificador|Matrícula'),
            ('funcao', 'Fun'), ('departamento', 'Departamento')
    ) AS fields (field_name, pattern) ON cell.kind = 'text' AND regexp_matches(cell.text, pattern)
    QUALIFY place = min(place) OVER (PARTITION BY report_id, row_no, field_name)
)
SELECT
    report_id,
    row_no,
    field_name,
    (place - 1)::INT AS col_no,
    regexp_replace(
        CASE
            WHEN cell.text LIKE '%:%' THEN regexp_replace(cell.text, '^[^:]*:', '')
            WHEN neighbour.kind = 'duration' THEN NULL
            WHEN neighbour.kind = 'number' AND try_cast(neighbour.text AS DOUBLE) = 0 THEN NULL
            WHEN neighbour.kind = 'bool' AND neighbour.text = 'False' THEN NULL
            ELSE nullif(neighbour.text, '')
        END,
        '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'
    ) AS field_value
FROM labelled
