-- uses: _sightings
WITH stretches AS (
    SELECT * FROM _sightings
    QUALIFY sighting_no = 1
        OR status IS DISTINCT FROM lag(status) OVER (PARTITION BY company_id, external_id ORDER BY sighting_no)
),
transitions AS (
    SELECT
        company_id,
        external_id,
        lag(status) OVER in_order AS from_status,
        status AS to_status,
        (epoch_us(staged_at) - epoch_us(lag(staged_at) OVER in_order)) / 1e6 AS seconds
    FROM stretches
    WINDOW in_order AS (PARTITION BY company_id, external_id ORDER BY sighting_no)
    QUALIFY sighting_no > 1
)
SELECT
    company_id, from_status, to_status,
    count(*) AS n_transitions, count(DISTINCT external_id) AS n_procedures, avg(seconds) AS mean_seconds
FROM transitions
GROUP BY ALL
