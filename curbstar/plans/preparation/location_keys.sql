SELECT row_no, address_key, lat_tick, lon_tick, geo_key, location_key
FROM keyed_reports
