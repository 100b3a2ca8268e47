SELECT
    region,
    nullif(count(*) FILTER (year = 2023 AND in_months AND in_types), 0) AS total_requests,
    nullif(count(*) FILTER (year = 2022 AND in_months AND in_types), 0) AS baseline_requests,
    nullif(count(*) FILTER (year = 2025 AND in_months AND in_types), 0) AS comparison_requests,
    (coalesce(comparison_requests, 0) - baseline_requests) / baseline_requests AS change_ratio,
    nullif(count(*) FILTER (year = 2023 AND in_months AND violation_type = 'Bulk Items'), 0)
        AS bulk_requests,
    nullif(count(*) FILTER (year = 2023 AND in_months AND in_types AND is_hazardous), 0)
        AS hazmat_requests,
    nullif(count(*) FILTER (year = 2023 AND month <= 8 AND in_types), 0) AS requests_ytd
FROM (
    SELECT
        *,
        month BETWEEN 6 AND 8 AS in_months,
        violation_type IN ('General', 'Hazardous') AS in_types,
        type_category = 'Hazardous' AS is_hazardous
    FROM classed_reports
)
GROUP BY region
