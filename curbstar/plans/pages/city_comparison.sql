SELECT
    city,
    count(*) AS total_requests,
    nullif(count(*) FILTER (year = 2022), 0) AS baseline_requests,
    nullif(count(*) FILTER (year = 2025), 0) AS comparison_requests,
    (coalesce(comparison_requests, 0) - baseline_requests) / baseline_requests AS change_ratio,
    count(*) FILTER (is_closed) / count(*) AS closure_rate,
    count(*) FILTER (violation_type = 'Bulk Items') / count(*) AS bulk_share
FROM filled_reports
GROUP BY city
