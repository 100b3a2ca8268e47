SELECT
    count(*) AS total_requests,
    coalesce(avg(is_closed::INT), 0) AS closure_rate,
    nullif(count(*) FILTER (status_category = 'Open'), 0) AS open_backlog,
    nullif(count(*) FILTER (year = 2022), 0) AS baseline_requests,
    nullif(count(*) FILTER (year = 2025), 0) AS comparison_requests,
    (coalesce(comparison_requests, 0) - baseline_requests) / baseline_requests AS change_ratio
FROM classed_reports
