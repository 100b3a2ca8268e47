SELECT
    CASE grouping(region, council_district)
        WHEN 0 THEN 'district' WHEN 1 THEN 'region' ELSE 'all'
    END AS level,
    region,
    council_district,
    count(DISTINCT [zip_code]) AS distinct_zips,
    nullif(count(*) FILTER (year = 2025), 0) AS total_requests
FROM keyed_reports
GROUP BY ROLLUP (region, council_district)
HAVING count(*) > 0
