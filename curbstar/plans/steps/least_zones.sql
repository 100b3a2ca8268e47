-- Each point's zone in every layer; the least name wins an overlap.
SELECT
    latitude,
    longitude,
    min(zone_id) FILTER (layer = 'zip') AS map_zip,
    min(zone_id) FILTER (layer = 'district' AND regexp_full_match(zone_id, '[+-]?\d+'))::BIGINT
        AS map_district,
    min(zone_id) FILTER (layer = 'precinct') AS map_precinct,
    min(zone_id) FILTER (layer = 'city') AS city
FROM containing_zones
GROUP BY latitude, longitude
