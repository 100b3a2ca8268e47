SELECT
    row_number() OVER (ORDER BY count(*) DESC, location_key)::INT AS hotspot_rank,
    location_key,
    count(*) AS requests,
    min(created_ts) AS first_created,
    max(created_ts) AS last_created,
    first(location ORDER BY row_no) AS location,
    first(zip_code ORDER BY row_no) AS zip_code
FROM keyed_reports
WHERE location_key <> 'UNKNOWN'
GROUP BY location_key
QUALIFY hotspot_rank <= 100
