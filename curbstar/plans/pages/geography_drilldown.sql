SELECT
    CASE grouping(region, council_district, zip_code)
        WHEN 0 THEN 'zip' WHEN 1 THEN 'district' WHEN 3 THEN 'region' ELSE 'all'
    END AS level,
    region,
    council_district,
    zip_code,
    count(*) AS total_requests,
    nullif(count(*) FILTER (year = 2022), 0) AS baseline_requests,
    nullif(count(*) FILTER (year = 2025), 0) AS comparison_requests,
    (coalesce(comparison_requests, 0) - baseline_requests) / baseline_requests AS change_ratio
FROM keyed_reports
GROUP BY ROLLUP (region, council_district, zip_code)
HAVING count(*) > 0
