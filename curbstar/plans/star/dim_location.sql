SELECT location_key, location, latitude, longitude, zip_code, police_precinct, council_district
FROM keyed_reports
QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY row_no) = 1
