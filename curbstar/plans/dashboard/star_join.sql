SELECT
    row_no,
    request_id,
    year(calendar_date)::INT AS year,
    'Q' || quarter(calendar_date) || ' ' || year(calendar_date) AS quarter_name,
    isodow(calendar_date) >= 6 AS is_weekend,
    region,
    council_district,
    zip_code,
    dumping_description AS dump_type,
    violation_type,
    type_category,
    violation_located_at AS location_type,
    location_category,
    status,
    status_category,
    is_closed,
    method_received AS source_name,
    source_category
FROM classed_reports
LEFT JOIN calendar_days ON calendar_date = created_date
