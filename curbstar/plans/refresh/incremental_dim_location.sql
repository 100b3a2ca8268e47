SELECT
    location_key, location, latitude, longitude, zip_code, police_precinct, council_district,
    update_id AS added_by_update
FROM (SELECT * FROM keyed_reports UNION ALL BY NAME SELECT * FROM keyed_updates)
WINDOW place AS (PARTITION BY location_key ORDER BY row_no NULLS LAST, published_at, update_id)
QUALIFY row_number() OVER place = 1
