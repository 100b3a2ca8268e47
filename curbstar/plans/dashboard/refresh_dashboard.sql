SELECT
    page,
    member,
    count(*) AS requests,
    nullif(count(*) FILTER (year = 2022), 0) AS baseline_requests,
    nullif(count(*) FILTER (year = 2025), 0) AS comparison_requests,
    (coalesce(comparison_requests, 0) - baseline_requests) / baseline_requests AS change_ratio
FROM (
    SELECT
        unnest(['executive', 'geographic', 'category', 'temporal']) AS page,
        unnest(['ALL', filled_zip, dumping_description, weekday]) AS member,
        year
    FROM filled_reports
)
GROUP BY page, member
