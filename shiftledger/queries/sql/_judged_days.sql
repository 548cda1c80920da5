-- uses: timecard_blocks
SELECT
    *,
    if(entrada >= '18:00' OR departamento LIKE '%Noite%', 'noite', 'dia') AS shift,
    CASE
        WHEN nome IS NULL OR nome = '' THEN 'no_name'
        WHEN regexp_full_match(departamento, 'Téc\. Enfermagem R[12] (Dia|Noite)') IS NOT TRUE THEN 'department'
        WHEN work_date IS NULL THEN 'bad_date'
    END AS reject_reason
FROM _day_rows JOIN timecard_blocks USING (report_id, first_row)
