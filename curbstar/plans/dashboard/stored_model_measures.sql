WITH on_right_of_way AS (
    SELECT * REPLACE (
        filled_precinct AS region, if(year BETWEEN 2021 AND 2026, month, NULL) AS month
    )
    FROM filled_reports
    WHERE location_category = 'ROW' AND year IN (2022, 2025)
)
SELECT
    region,
    shown::INT AS month,
    nullif(count(*) FILTER (year = 2025 AND r.month = shown), 0) AS total_requests,
    nullif(count(*) FILTER (year = 2022 AND r.month = shown), 0) AS baseline_requests,
    total_requests AS comparison_requests,
    (coalesce(comparison_requests, 0) - baseline_requests) / baseline_requests AS change_ratio,
    nullif(count(*) FILTER (year = 2025 AND r.month = shown AND violation_type = 'Bulk Items'), 0)
        AS bulk_requests,
    nullif(count(*) FILTER (year = 2025 AND r.month = shown AND type_category = 'Hazardous'), 0)
        AS hazmat_requests,
    nullif(count(*) FILTER (year = 2025), 0) AS requests_ytd
FROM on_right_of_way AS r
JOIN range(1, 13) AS months (shown) ON r.month = shown OR (year = 2025 AND r.month < shown)
GROUP BY region, shown
