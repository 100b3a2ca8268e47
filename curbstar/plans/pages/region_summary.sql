SELECT
    region,
    count(*) AS total_requests,
    nullif(count(*) FILTER (year = 2022), 0) AS baseline_requests,
    nullif(count(*) FILTER (year = 2025), 0) AS comparison_requests,
    (coalesce(comparison_requests, 0) - baseline_requests) / baseline_requests AS change_ratio,
    dense_rank() OVER (ORDER BY count(*) DESC)::INT AS volume_rank
FROM keyed_reports
GROUP BY region
