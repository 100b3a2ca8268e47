WITH months AS (
    SELECT zip_code, make_date(year, month, 1) AS month_start, count(*) AS requests
    FROM keyed_reports
    WHERE year BETWEEN 2021 AND 2026
    GROUP BY 1, 2
),
a_year_on AS (
    SELECT zip_code, (month_start + INTERVAL 1 YEAR)::DATE AS month_start, requests
    FROM months
    WHERE year(months.month_start) < 2026
)
SELECT
    coalesce(own.zip_code, earlier.zip_code) AS zip_code,
    coalesce(own.month_start, earlier.month_start) AS month_start,
    own.requests,
    earlier.requests AS prior_year_requests,
    (coalesce(own.requests, 0) - earlier.requests) / earlier.requests AS change_ratio
FROM months AS own
FULL JOIN a_year_on AS earlier
    ON own.zip_code IS NOT DISTINCT FROM earlier.zip_code AND own.month_start = earlier.month_start
