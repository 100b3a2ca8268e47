SELECT
    number::INT AS month,
    monthname(make_date(2000, number, 1)) AS month_name,
    nullif(count(*) FILTER (year = 2022), 0) AS baseline_requests,
    nullif(count(*) FILTER (year = 2025), 0) AS comparison_requests,
    (coalesce(comparison_requests, 0) - baseline_requests) / baseline_requests AS change_ratio
FROM range(1, 13) AS months (number)
LEFT JOIN keyed_reports ON month = number
GROUP BY number
