SELECT
    row_no,
    request_id,
    created_date,
    hour,
    dense_rank() OVER (ORDER BY region, council_district, zip_code) AS geography_key,
    dense_rank() OVER (ORDER BY dumping_description) AS dump_type_key,
    dense_rank() OVER (ORDER BY violation_located_at) AS dump_location_key,
    dense_rank() OVER (ORDER BY status) AS status_key,
    dense_rank() OVER (ORDER BY method_received) AS intake_key,
    1::BIGINT AS request_count
FROM keyed_reports
