SELECT
    region,
    calendar_date,
    requests,
    sum(requests) OVER (PARTITION BY region, year(calendar_date) ORDER BY calendar_date)::BIGINT
        AS requests_ytd
FROM (SELECT * FROM (SELECT DISTINCT region FROM keyed_reports), calendar_days)
LEFT JOIN (
    SELECT region, created_date AS calendar_date, count(*) AS requests
    FROM keyed_reports
    GROUP BY region, created_date
) USING (region, calendar_date)
