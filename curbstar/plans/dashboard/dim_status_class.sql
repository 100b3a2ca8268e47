SELECT DISTINCT
    dense_rank() OVER (ORDER BY status) AS status_key, status, status_category, is_closed
FROM classed_reports
