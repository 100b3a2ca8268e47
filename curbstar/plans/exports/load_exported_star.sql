SELECT
    request_id,
    created_ts,
    zip_code,
    council_district,
    location_key,
    weekofyear(created_date)::INT AS week_of_year,
    first_value(location) OVER place AS location,
    first_value(latitude) OVER place AS latitude,
    first_value(longitude) OVER place AS longitude,
    dumping_description,
    method_received,
    status
FROM keyed_records
WHERE (SELECT failed_gate FROM record_gates) IS NULL
WINDOW place AS (PARTITION BY location_key ORDER BY file_name, record_no)
