-- uses: technician_assignments
-- DuckDB counts edits in bytes, so each pair is first respelt with one byte for each of its letters.
WITH unknown AS (
    SELECT company_id, name_key, count(*) AS n_assignments
    FROM technician_assignments WHERE technician_id IS NULL GROUP BY ALL
),
pairs AS (
    SELECT
        company_id, unknown.name_key, technician_id, technician_name,
        string_split(unknown.name_key, '') AS typed,
        string_split(known.name_key, '') AS meant,
        list_sort(list_distinct(typed || meant)) AS alphabet
    FROM unknown JOIN _keyed_technicians AS known USING (company_id)
),
candidates AS (
    SELECT
        *,
        levenshtein(
            array_to_string([chr(list_position(alphabet, letter)) FOR letter IN typed], ''),
            array_to_string([chr(list_position(alphabet, letter)) FOR letter IN meant IF letter != ''], '')
        )::INT AS edit_distance
    FROM pairs
    WHERE edit_distance <= 2
)
SELECT company_id, name_key, n_assignments, technician_id, technician_name, edit_distance
FROM unknown LEFT JOIN candidates USING (company_id, name_key)
QUALIFY row_number() OVER (PARTITION BY company_id, name_key ORDER BY edit_distance, technician_id) = 1
