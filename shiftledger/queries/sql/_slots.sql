SELECT company_id, external_id, unnest(names) AS slot_name, generate_subscripts(names, 1) AS slot_no
FROM (
    SELECT
        *,
        [technician1, technician2, technician3, technician4, technician5, technician6, technician7, technician8]
            AS names
    FROM hospital_procedures
)
