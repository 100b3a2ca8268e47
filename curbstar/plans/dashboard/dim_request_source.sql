SELECT DISTINCT
    dense_rank() OVER (ORDER BY method_received) AS intake_key,
    method_received AS source_name,
    source_category
FROM classed_reports
