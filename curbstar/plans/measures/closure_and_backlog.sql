SELECT
    council_district,
    dumping_description,
    count(*) AS total_requests,
    nullif(count(*) FILTER (is_closed), 0) AS closed_requests,
    nullif(count(*) FILTER (status_category = 'Open'), 0) AS open_backlog,
    coalesce(closed_requests, 0) / total_requests AS closure_rate
FROM classed_reports
GROUP BY council_district, dumping_description
