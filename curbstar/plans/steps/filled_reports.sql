-- Classed reports with their geography as reported and as filled from the map.
SELECT
    *,
    coalesce(zip_code, map_zip) AS filled_zip,
    coalesce(council_district, map_district) AS filled_district,
    coalesce(nullif(police_precinct, 'Unknown'), map_precinct, 'Unknown') AS filled_precinct,
    if(latitude IS NULL OR longitude IS NULL, 'no_coordinates', 'unmatched') AS unfilled_because
FROM classed_reports
LEFT JOIN least_zones USING (latitude, longitude)
