SELECT DISTINCT
    dense_rank() OVER (ORDER BY violation_located_at) AS dump_location_key,
    violation_located_at AS location_type,
    location_category
FROM classed_reports
