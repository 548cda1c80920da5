SELECT
    (3 - grouping(hospital_name) - grouping(agreement) - grouping(procedure_type))::INT AS detail_level,
    company_id, month_start, hospital_name, agreement, procedure_type,
    count(*) AS n_procedures,
    count(*) FILTER (validated) AS n_validated,
    count(*) FILTER (patient_new) AS n_new_patient,
    count(*) FILTER (suspended_reason != '') AS n_suspended,
    count(DISTINCT patient_name) FILTER (patient_name != '') AS n_patients
FROM (SELECT *, date_trunc('month', procedure_date)::DATE AS month_start FROM hospital_procedures)
GROUP BY company_id, month_start, ROLLUP (hospital_name, agreement, procedure_type)
