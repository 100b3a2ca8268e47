SELECT * EXCLUDE (
    created_date, region, category_key, address_key, lat_tick, lon_tick, geo_key, location_key
)
FROM keyed_reports
