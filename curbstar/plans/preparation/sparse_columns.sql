SELECT
    column_name,
    count(*) FILTER (is_missing) AS missing_rows,
    missing_rows / count(*) AS missing_share,
    missing_share > 0.75 AS dropped
FROM raw_values
GROUP BY column_name
