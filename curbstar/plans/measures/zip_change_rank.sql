WITH zips AS (
    SELECT
        zip_code,
        nullif(count(*) FILTER (year = 2022), 0) AS baseline_requests,
        nullif(count(*) FILTER (year = 2025), 0) AS comparison_requests,
        (coalesce(comparison_requests, 0) - baseline_requests) / baseline_requests AS change_ratio,
        if(baseline_requests >= 50, 'Yes', 'No') AS has_baseline
    FROM keyed_reports
    GROUP BY zip_code
)
SELECT *, if(has_baseline = 'Yes', dense_rank() OVER rivals, NULL)::INT AS change_rank
FROM zips
WINDOW rivals AS (PARTITION BY has_baseline ORDER BY change_ratio DESC)
