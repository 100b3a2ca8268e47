SELECT
    zip_code,
    zip_code IN (SELECT zone_id FROM boundaries WHERE layer = 'zip') AS has_boundary,
    count(*) AS checked,
    count(*) FILTER (list_contains(zones, zip_code)) AS agreeing,
    count(*) FILTER (NOT list_contains(zones, zip_code)) AS elsewhere,
    count(*) FILTER (zones IS NULL) AS outside
FROM keyed_reports
LEFT JOIN (
    SELECT latitude, longitude, list(zone_id) AS zones
    FROM containing_zones
    WHERE layer = 'zip'
    GROUP BY latitude, longitude
) USING (latitude, longitude)
WHERE zip_code IS NOT NULL AND geo_key IS NOT NULL
GROUP BY zip_code
