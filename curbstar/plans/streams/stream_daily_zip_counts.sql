SELECT
    created_date,
    zip_code,
    count(*) AS requests,
    nullif(count(*) FILTER (violation_type = 'Bulk Items'), 0) AS bulk_requests,
    nullif(count(*) FILTER (type_category = 'Hazardous'), 0) AS hazmat_requests
FROM classed_reports
WHERE created_date IS NOT NULL
GROUP BY created_date, zip_code
