SELECT DISTINCT
    update_id,
    updated_at,
    request_id,
    created_ts,
    status,
    coalesce(u.zip_code, map_zip) AS zip_code,
    CASE
        WHEN u.zip_code IS NOT NULL THEN 'reported'
        WHEN geo_key IS NULL THEN 'no_coordinates'
        WHEN map_zip IS NULL THEN 'unmatched'
        ELSE 'imputed'
    END AS zip_source,
    location_key,
    category_key
FROM keyed_updates AS u
LEFT JOIN least_zones USING (latitude, longitude)
