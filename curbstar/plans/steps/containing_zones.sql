-- Every zone that contains a reported point: inside a polygon's first ring and in no other.
WITH rings AS (
    SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring
    FROM boundaries
),
edges AS MATERIALIZED (
    SELECT
        * EXCLUDE (a, b),
        a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2,
        min(a.lon) OVER (PARTITION BY boundary_id, ring_no) AS west,
        max(a.lon) OVER (PARTITION BY boundary_id, ring_no) AS east,
        unnest(generate_series(
            floor(least(a.lat, b.lat) * 500)::BIGINT, floor(greatest(a.lat, b.lat) * 500)::BIGINT
        )) AS band
    FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
),
enclosing_rings AS (
    SELECT latitude, longitude, layer, zone_id, boundary_id, ring_no
    FROM (
        SELECT latitude, longitude FROM keyed_reports
        UNION
        SELECT latitude, longitude FROM keyed_updates
    )
    JOIN edges ON band = floor(latitude * 500)
    WHERE latitude >= least(y1, y2) AND latitude < greatest(y1, y2)
        AND longitude BETWEEN west AND east
    GROUP BY ALL
    HAVING count(*) FILTER (longitude < x1 + (x2 - x1) * (latitude - y1) / (y2 - y1)) % 2 = 1
)
SELECT DISTINCT latitude, longitude, layer, zone_id
FROM enclosing_rings
GROUP BY latitude, longitude, layer, zone_id, boundary_id
HAVING max(ring_no) = 1
