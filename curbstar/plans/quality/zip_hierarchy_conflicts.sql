WITH parents AS (
    SELECT zip_code, region, council_district, count(*) AS reports
    FROM keyed_reports
    WHERE zip_code IS NOT NULL AND council_district IS NOT NULL AND region <> 'Unknown'
    GROUP BY zip_code, region, council_district
)
SELECT
    zip_code,
    sum(reports)::BIGINT AS requests,
    count(DISTINCT region) AS regions,
    count(DISTINCT council_district) AS districts,
    first(region ORDER BY reports DESC, region, council_district) AS main_region,
    first(council_district ORDER BY reports DESC, region, council_district) AS main_district,
    max(reports) / sum(reports) AS main_share,
    count(*) = 1 AS nests
FROM parents
GROUP BY zip_code
