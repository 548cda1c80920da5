-- uses: _day_rows, timecard_labels
WITH RECURSIVE places AS (
    SELECT report_id, unnest(generate_series(1, max(row_no))) AS place FROM timecard_rows GROUP BY report_id
),
inline_names AS (
    SELECT DISTINCT
        report_id,
        row_no AS place,
        [
            regexp_replace(cell.text, '^[^:]*:[\s\pZ\v\x85]*|[\s\pZ\v\x85]+$', '', 'g')
            FOR cell IN cells
            IF cell.kind = 'text' AND regexp_matches(cell.text, '(?s)^[\s\pZ\v\x85]*Nome[^:]*:.*[^\s\pZ\v\x85]')
        ][-1] AS inline_name
    FROM timecard_rows
),
searched AS (
    SELECT report_id, place, row_no, coalesce(min(days.row_no) OVER this_search, place + 10) AS search_end
    FROM (SELECT *, unnest(range(place + 1, place + 10)) AS row_no FROM places)
    LEFT JOIN _day_rows AS days USING (report_id, row_no)
    WINDOW this_search AS (PARTITION BY report_id, place)
),
headers AS (
    SELECT
        report_id,
        place,
        search_end,
        coalesce(
            any_value(inline_name),
            first(field_value ORDER BY row_no) FILTER (field_name = 'nome' AND field_value IS NOT NULL)
        ) AS nome,
        last(field_value ORDER BY row_no) FILTER (field_name = 'matricula') AS matricula,
        last(field_value ORDER BY row_no) FILTER (field_name = 'funcao') AS funcao,
        last(field_value ORDER BY row_no) FILTER (field_name = 'departamento') AS departamento,
        nome != '' AND regexp_full_match(departamento, 'Téc\. Enfermagem R[12] (Dia|Noite)') AS is_accepted
    FROM searched LEFT JOIN inline_names USING (report_id, place) LEFT JOIN timecard_labels USING (report_id, row_no)
    WHERE row_no <= search_end
    GROUP BY report_id, place, search_end
),
run_ends AS (
    SELECT report_id, row_no AS search_end, max(row_no) OVER (PARTITION BY report_id, first_row) AS last_day
    FROM _day_rows
),
steps AS MATERIALIZED (
    SELECT *, if(is_accepted, coalesce(last_day + 1, search_end), search_end + 1) AS next_place
    FROM headers LEFT JOIN run_ends USING (report_id, search_end)
),
visited AS (
    SELECT report_id, place FROM steps WHERE place = 1
    UNION ALL
    SELECT report_id, next_place FROM visited JOIN steps USING (report_id, place)
)
SELECT
    report_id, row_no, nome, matricula, funcao, departamento,
    work_date, status, entrada, saida, horas_trabalhadas_min, extra_min,
    if(entrada >= '18:00' OR departamento LIKE '%Noite%', 'noite', 'dia') AS shift
FROM visited JOIN steps USING (report_id, place) JOIN _day_rows USING (report_id)
WHERE is_accepted AND row_no >= search_end AND row_no < next_place AND work_date IS NOT NULL
