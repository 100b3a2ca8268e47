SELECT
    zip_code,
    if(year BETWEEN 2021 AND 2026, year, NULL) AS year,
    count(*) AS total_requests,
    nullif(count(*) FILTER (violation_type = 'Bulk Items'), 0) AS bulk_requests,
    nullif(count(*) FILTER (type_category = 'Hazardous'), 0) AS hazmat_requests
FROM classed_reports
GROUP BY 1, 2
