SELECT
    row_no, request_id, created_ts, created_date, method_received, status, police_precinct,
    council_district, zip_code, violation_located_at, dumping_description, location_key,
    category_key
FROM keyed_reports
