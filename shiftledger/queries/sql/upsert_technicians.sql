-- uses: _reported_days
WITH reported AS (
    SELECT company_id, nome AS technician_name, count(DISTINCT work_date) AS n_dates FROM _reported_days GROUP BY ALL
)
SELECT
    company_id,
    technician_name,
    coalesce(technicians.technician_id, md5(to_json([company_id, technician_name])::TEXT)::UUID::TEXT) AS technician_id,
    technicians.technician_id IS NULL AS is_new,
    coalesce(n_dates, 0) AS n_dates
FROM technicians FULL JOIN reported USING (company_id, technician_name)
