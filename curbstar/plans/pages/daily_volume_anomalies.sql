WITH days AS (
    SELECT zip_code, created_date, count(*) AS requests
    FROM keyed_reports
    WHERE zip_code IS NOT NULL AND created_date IS NOT NULL
    GROUP BY zip_code, created_date
),
weeks_later AS (
    SELECT zip_code, created_date + 7 * weeks::INT AS created_date, requests AS earlier_requests
    FROM days, range(1, 9) AS steps (weeks)
)
SELECT
    zip_code,
    created_date,
    requests,
    coalesce(sum(earlier_requests), 0) / 8 AS expected,
    (requests - expected) / sqrt(expected + 1) AS score,
    score >= 4 AS is_anomaly
FROM days
LEFT JOIN weeks_later USING (zip_code, created_date)
GROUP BY zip_code, created_date, requests
