-- uses: _timed_assignments
SELECT
    company_id,
    name_key,
    one.external_id AS first_id,
    other.external_id AS second_id,
    greatest(one.started_at, other.started_at) AS overlap_start,
    date_diff('minute', overlap_start, least(one.ended_at, other.ended_at)) AS overlap_min
FROM _timed_assignments AS one JOIN _timed_assignments AS other USING (company_id, name_key)
WHERE one.external_id < other.external_id
    AND one.hospital_name != other.hospital_name AND one.hospital_name != '' AND other.hospital_name != ''
    AND one.ended_at IS NOT NULL AND other.ended_at IS NOT NULL
    AND overlap_min >= 1
