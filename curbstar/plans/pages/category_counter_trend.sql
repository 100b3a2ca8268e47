WITH changes AS (
    SELECT
        level,
        label,
        nullif(count(*) FILTER (year = 2022), 0) AS baseline_requests,
        nullif(count(*) FILTER (year = 2025), 0) AS comparison_requests,
        (coalesce(comparison_requests, 0) - baseline_requests) / baseline_requests AS change_ratio
    FROM (
        SELECT
            unnest(['material', 'type', 'overall']) AS level,
            unnest([dumping_description, violation_type, NULL]) AS label,
            year
        FROM classed_reports
    )
    GROUP BY level, label
)
SELECT *, coalesce(change_ratio * overall_change < 0, false) AS against_trend
FROM changes, (SELECT change_ratio AS overall_change FROM changes WHERE level = 'overall')
WHERE level <> 'overall'
