-- uses: technician_assignments, procedure_timings
SELECT technician_assignments.*, hospital_name, procedure_date, started_at, ended_at, duration_min, shift_date
FROM technician_assignments
JOIN hospital_procedures USING (company_id, external_id)
JOIN procedure_timings USING (company_id, external_id)
