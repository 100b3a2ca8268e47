WITH in_window AS (
    SELECT *, count(*) OVER (PARTITION BY region, location_key, dumping_description) AS of_material
    FROM keyed_reports
    WHERE weekday = 'Friday' AND hour <= 4 AND location_key <> 'UNKNOWN'
),
places AS (
    SELECT
        region,
        location_key,
        count(DISTINCT created_date) AS nights,
        count(*) AS window_requests,
        first(dumping_description ORDER BY of_material DESC, dumping_description) AS top_material
    FROM in_window
    GROUP BY region, location_key
)
SELECT region, row_number() OVER priority::INT AS target_rank, * EXCLUDE (region)
FROM places
WINDOW priority AS (PARTITION BY region ORDER BY nights DESC, window_requests DESC, location_key)
QUALIFY target_rank <= 10
