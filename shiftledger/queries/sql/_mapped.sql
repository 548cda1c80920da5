-- uses: _fields
-- Each JSON object among the records as a procedure row, valid or not.
WITH stripped AS (
    SELECT
        *,
        CASE
            WHEN truthy['work_shift'] THEN 'work_shift'
            WHEN truthy['start'] THEN 'start'
            WHEN truthy['estimated_start'] THEN 'estimated_start'
        END AS shift_source,
        [
            regexp_replace(item, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')
            FOR item IN [texts['date'], texts['prescription_date'], split_part(texts[shift_source], ':', 1)]
        ] AS cleaned,
        '{' || array_to_string([
            '"' || key || '": "' || regexp_replace(texts[key], '(["\\])', '\\\1', 'g') || '"'
            FOR key IN [
                'bed', 'end', 'localization', 'situation', 'start', 'technician1', 'technician2', 'technician3',
                'technician4', 'technician5', 'technician6', 'technician7', 'technician8'
            ]
        ], ', ') || '}' AS watched
    FROM _fields
),
dated AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(cleaned[1], '\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?') AND cleaned[1] NOT LIKE '%0000%'
            THEN try_strptime(cleaned[1], ['%d/%m/%Y', '%Y-%m-%d'])::DATE
        END AS procedure_date,
        CASE WHEN regexp_full_match(cleaned[2],
            '(\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?)([ T]([01]?\d|2[0-3])(:[0-5]\d){1,2})?')
            AND cleaned[2] NOT LIKE '%0000%'
            THEN try_strptime(cleaned[2], [
                '%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S',
                '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S'
            ])
        END AS prescription_date
    FROM stripped
)
SELECT
    record_id,
    shift_source,
    NOT truthy['date'] OR procedure_date IS NOT NULL AS date_ok,
    NOT truthy['prescription_date'] OR prescription_date IS NOT NULL
        OR (cleaned[2] LIKE '%/%' AND split_part(cleaned[2], ' ', 1) NOT LIKE '%/%/%') AS prescription_ok,
    texts['id'] AS external_id,
    texts['sheet'] AS external_sheet,
    copied['hospital'] AS hospital_name,
    copied['doctor'] AS doctor,
    copied['technician1'] AS technician1,
    copied['technician2'] AS technician2,
    copied['technician3'] AS technician3,
    copied['technician4'] AS technician4,
    copied['technician5'] AS technician5,
    copied['technician6'] AS technician6,
    copied['technician7'] AS technician7,
    copied['technician8'] AS technician8,
    copied['patient'] AS patient_name,
    truthy['new_patient'] AS patient_new,
    procedure_date,
    prescription_date,
    copied[if(json_type(raw_data, '$.classification') = 'OBJECT', 'classification.name', 'classification')]
        AS classification,
    copied['proc'] AS procedure_type,
    copied['localization'] AS localization,
    texts['bed'] AS bed,
    copied['access'] AS access_type,
    CASE
        WHEN coalesce(shift_source, 'work_shift') = 'work_shift' THEN copied['work_shift']
        WHEN regexp_full_match(cleaned[3], '\+?0*([7-9]|1[0-8])') THEN 'dia'
        WHEN regexp_full_match(cleaned[3], '[+-]?\d+') THEN 'noite'
    END AS work_shift,
    copied['start'] AS start_time,
    copied['end'] AS end_time,
    copied['estimated_start'] AS estimated_start,
    copied['situation'] AS status,
    copied['suspended_reason'] AS suspended_reason,
    copied['interrupted'] AS interrupted,
    copied['agreement'] AS agreement,
    truthy['validated'] AS validated,
    md5(array_to_string([
        CASE
            WHEN unicode(piece) BETWEEN 32 AND 126 THEN piece
            WHEN unicode(piece) IN (8, 9, 10, 12, 13) THEN substr(to_json(piece)::TEXT, 2, 2)
            WHEN unicode(piece) < 65536 THEN printf('\u%04x', unicode(piece))
            ELSE printf('\u%04x\u%04x', 55296 + (unicode(piece) - 65536) // 1024, 56320 + unicode(piece) % 1024)
        END
        FOR piece IN regexp_extract_all(watched, '[ -~]+|[^ -~]')
    ], '')) AS sync_hash,
    raw_data
FROM dated
