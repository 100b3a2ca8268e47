WITH zips AS (
    SELECT
        zip_code,
        nullif(count(*) FILTER (year = 2022), 0) AS baseline_requests,
        nullif(count(*) FILTER (year = 2025), 0) AS comparison_requests,
        (coalesce(comparison_requests, 0) - baseline_requests) / baseline_requests AS change_ratio
    FROM keyed_reports
    WHERE zip_code IS NOT NULL
    GROUP BY zip_code
    HAVING baseline_requests >= 50
)
SELECT 'growth' AS direction, row_number() OVER steepest::INT AS list_rank, *
FROM zips
WINDOW steepest AS (ORDER BY change_ratio DESC, zip_code)
QUALIFY list_rank <= 10
UNION ALL
SELECT 'decline', row_number() OVER (ORDER BY change_ratio, zip_code)::INT AS list_rank, *
FROM zips
QUALIFY list_rank <= 10
