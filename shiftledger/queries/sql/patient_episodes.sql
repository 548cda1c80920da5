-- uses: _name_keys
WITH visits AS (
    SELECT
        company_id, name_key AS patient_key, procedure_date, hospital_name,
        procedure_date - lag(procedure_date) OVER (PARTITION BY company_id, name_key ORDER BY procedure_date) AS gap
    FROM hospital_procedures JOIN _name_keys ON name = patient_name
    WHERE name_key != '' AND procedure_date IS NOT NULL
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 7)
        OVER (PARTITION BY company_id, patient_key ORDER BY procedure_date) AS episode
    FROM visits
)
SELECT
    company_id,
    patient_key,
    episode::INT AS episode_no,
    min(procedure_date) AS first_date,
    max(procedure_date) AS last_date,
    count(*) AS n_procedures,
    count(DISTINCT hospital_name) FILTER (hospital_name != '') AS n_hospitals,
    (first_date - lag(last_date)
        OVER (PARTITION BY company_id, patient_key ORDER BY episode))::INT AS days_since_previous
FROM numbered
GROUP BY company_id, patient_key, episode
