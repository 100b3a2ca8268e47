WITH gates (gate_order, gate_name, violations) AS (
    SELECT 1, 'fact_grain', count(*) - count(DISTINCT [request_id]) FROM keyed_reports
    UNION ALL
    SELECT 2, 'null_location_key', count(*) - count(location_key) FROM keyed_reports
    UNION ALL
    SELECT 3, 'null_category_key', count(*) - count(category_key) FROM keyed_reports
    UNION ALL
    SELECT 4, 'dim_location_unique', count(*) - count(DISTINCT [location_key])
    FROM (SELECT DISTINCT location_key FROM keyed_reports)
    UNION ALL
    SELECT 5, 'dim_category_unique', count(*) - count(DISTINCT [category_key])
    FROM (
        SELECT DISTINCT violation_located_at, dumping_description, category_key FROM keyed_reports
    )
)
SELECT
    *,
    violations = 0 AS passed,
    gate_order IS NOT DISTINCT FROM min(gate_order) FILTER (violations > 0) OVER () AS first_failure
FROM gates
