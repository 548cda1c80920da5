-- uses: _source
-- For each JSON object among the records, its known keys under the three rules, as maps from key to value.
WITH objects AS (
    SELECT record_id, raw_data FROM _source
    WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'OBJECT' END
),
keyed AS (
    SELECT
        *,
        [
            'id', 'sheet', 'hospital', 'doctor', 'technician1', 'technician2', 'technician3', 'technician4',
            'technician5', 'technician6', 'technician7', 'technician8', 'patient', 'new_patient', 'date',
            'prescription_date', 'classification', 'classification.name', 'proc', 'localization', 'bed',
            'access', 'work_shift', 'start', 'end', 'estimated_start', 'situation', 'suspended_reason',
            'interrupted', 'agreement', 'validated'
        ] AS keys,
        json_extract(raw_data, ['$.' || key FOR key IN keys]) AS items
    FROM objects
)
SELECT
    record_id,
    raw_data,
    map(keys, [CASE WHEN item IS NULL THEN '' ELSE item ->> '$' END FOR item IN items]) AS copied,
    map(keys, [
        CASE item::TEXT WHEN 'null' THEN 'None' WHEN 'true' THEN 'True' WHEN 'false' THEN 'False'
            ELSE coalesce(item ->> '$', '') END
        FOR item IN items
    ]) AS texts,
    map(keys, [
        coalesce(item::TEXT NOT IN ('null', 'false', '""', '[]', '{}'), false)
            AND try_cast(item::TEXT AS DOUBLE) IS DISTINCT FROM 0
        FOR item IN items
    ]) AS truthy
FROM keyed
