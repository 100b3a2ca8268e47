WITH cells AS (
    SELECT
        floor(lat_tick / 20)::BIGINT AS cell_y,
        floor(lon_tick / 20)::BIGINT AS cell_x,
        count(*) AS requests,
        count(DISTINCT geo_key) AS locations
    FROM keyed_reports
    WHERE geo_key IS NOT NULL
    GROUP BY 1, 2
),
probes AS MATERIALIZED (
    SELECT cells.*, cell_y + step // 3 - 1 AS y, cell_x + step % 3 - 1 AS x
    FROM cells, range(9) AS steps (step)
)
SELECT probes.* EXCLUDE (y, x), sum(cells.requests)::BIGINT AS nearby_requests
FROM probes
JOIN cells ON cells.cell_y = y AND cells.cell_x = x
GROUP BY ALL
