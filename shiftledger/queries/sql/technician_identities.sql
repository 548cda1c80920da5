-- uses: _keyed_technicians
WITH RECURSIVE marks AS (
    SELECT company_id, technician_id, 'name ' || name_key AS mark FROM _keyed_technicians WHERE name_key != ''
    UNION
    SELECT technicians.company_id, technician_id, 'number ' || matricula
    FROM technicians JOIN daily_presence USING (technician_id)
    WHERE matricula != ''
),
links AS (
    SELECT one.technician_id AS reached, other.technician_id AS onward
    FROM marks AS one JOIN marks AS other USING (company_id, mark)
),
reach AS (
    SELECT technician_id, technician_id AS reached FROM technicians
    UNION
    SELECT technician_id, onward FROM reach JOIN links USING (reached)
)
SELECT technician_id, company_id, technician_name, min(reached) AS identity_id, count(*) AS identity_size
FROM technicians JOIN reach USING (technician_id)
GROUP BY ALL
