SELECT
    region,
    dumping_description,
    count(*) AS dated_requests,
    count(*) FILTER (weekday = 'Friday' AND hour <= 4) AS window_requests,
    window_requests / dated_requests AS window_share
FROM keyed_reports
WHERE created_ts IS NOT NULL
GROUP BY region, dumping_description
