SELECT
    category_key,
    violation_located_at,
    dumping_description,
    count(*) AS reports,
    first_value(violation_located_at) OVER by_use AS usual_site,
    first_value(dumping_description) OVER by_use AS usual_material
FROM keyed_reports
GROUP BY category_key, violation_located_at, dumping_description
WINDOW by_use AS (
    PARTITION BY category_key ORDER BY count(*) DESC, violation_located_at, dumping_description
)
QUALIFY row_number() OVER by_use > 1
