-- uses: _timed_assignments
SELECT
    assigned.company_id, external_id, name_key, slot_name, shift_date,
    CASE WHEN count(known.technician_id) = 0 THEN 'unknown_technician'
        ELSE coalesce(min(status), 'no_record') END AS reason
FROM _timed_assignments AS assigned
LEFT JOIN _keyed_technicians AS known USING (company_id, name_key)
LEFT JOIN daily_presence ON daily_presence.technician_id = known.technician_id AND work_date = shift_date
WHERE shift_date IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (status = 'presente') = 0
