SELECT
    grouping(year, region, type_category, source_category)::INT AS totalled,
    year,
    region,
    type_category,
    source_category,
    count(*) AS total_requests,
    count(*) FILTER (is_closed) / count(*) AS closure_rate,
    count(DISTINCT location_key) FILTER (location_key <> 'UNKNOWN') AS distinct_locations
FROM (SELECT * REPLACE (if(year BETWEEN 2021 AND 2026, year, NULL) AS year) FROM classed_reports)
GROUP BY CUBE (year, region, type_category, source_category)
HAVING count(*) > 0
