SELECT
    region,
    violation_located_at AS location_type,
    count(*) AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM keyed_reports
GROUP BY region, violation_located_at
QUALIFY rank() OVER (PARTITION BY region ORDER BY count(*) DESC) = 1
