WITH clocked AS (
    SELECT
        *,
        [
            try_cast(found.hours AS BIGINT) * 60 + try_cast(found.minutes AS BIGINT)
            FOR found IN [
                regexp_extract(
                    typed, '^[\s\pZ\v\x85]*([01]?\d|2[0-3]):([0-5]\d)(?::[0-5]\d)?[\s\pZ\v\x85]*$', ['hours', 'minutes']
                )
                FOR typed IN [start_time, end_time, estimated_start]
            ]
        ] AS clocks
    FROM hospital_procedures
)
SELECT
    company_id,
    external_id,
    procedure_date + to_minutes(clocks[1]) AS started_at,
    procedure_date + (clocks[2] < clocks[1])::INT + to_minutes(clocks[2]) AS ended_at,
    (clocks[2] - clocks[1] + 1440) % 1440 AS duration_min,
    clocks[1] - clocks[3] AS delay_min,
    floor((epoch_us(started_at) - epoch_us(prescription_date)) / 60e6)::BIGINT AS wait_min,
    CASE WHEN clocks[1] < 7 * 60 THEN procedure_date - 1 ELSE procedure_date END AS shift_date
FROM clocked
