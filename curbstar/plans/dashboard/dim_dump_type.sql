SELECT DISTINCT
    dense_rank() OVER (ORDER BY dumping_description) AS dump_type_key,
    dumping_description AS dump_type,
    violation_type,
    type_category
FROM classed_reports
