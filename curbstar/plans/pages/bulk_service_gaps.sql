SELECT
    filled_zip AS zip_code,
    nullif(count(*) FILTER (year = 2022), 0) AS baseline_requests,
    nullif(count(*) FILTER (year = 2025), 0) AS comparison_requests,
    (coalesce(comparison_requests, 0) - baseline_requests) / baseline_requests AS change_ratio,
    nullif(count(*) FILTER (year = 2022 AND violation_type = 'Bulk Items'), 0) AS bulk_baseline,
    nullif(count(*) FILTER (year = 2025 AND violation_type = 'Bulk Items'), 0) AS bulk_comparison,
    (coalesce(bulk_comparison, 0) - bulk_baseline) / bulk_baseline AS bulk_change,
    coalesce(bulk_change > 0 AND change_ratio < 0, false) AS is_gap
FROM filled_reports
WHERE filled_zip IS NOT NULL
GROUP BY filled_zip
HAVING baseline_requests >= 50
