-- uses: technician_assignments
WITH RECURSIVE links AS (
    SELECT DISTINCT one.technician_id AS reached, other.technician_id AS onward
    FROM technician_assignments AS one JOIN technician_assignments AS other USING (company_id, external_id)
    WHERE one.technician_id != other.technician_id
),
reach AS (
    SELECT technician_id, technician_id AS reached FROM technicians
    UNION
    SELECT technician_id, onward FROM reach JOIN links USING (reached)
)
SELECT
    technician_id,
    company_id,
    min(reached) AS pool_id,
    count(*) AS pool_size,
    (SELECT count(*) FROM links WHERE links.reached = technicians.technician_id) AS n_partners
FROM technicians JOIN reach USING (technician_id)
GROUP BY technician_id, company_id
