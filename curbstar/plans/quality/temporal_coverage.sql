WITH years (year) AS (
    SELECT year FROM keyed_reports WHERE year IS NOT NULL
    UNION
    SELECT year(calendar_date)::INT FROM calendar_days
),
every_day (year, created_date) AS (
    SELECT year, make_date(year, 1, 1) + unnest(range(dayofyear(make_date(year, 12, 31))))::INT
    FROM years
),
days AS (
    SELECT *, count(requests) OVER (PARTITION BY year ORDER BY created_date) AS stretch
    FROM every_day
    LEFT JOIN (
        SELECT created_date, count(*) AS requests FROM keyed_reports GROUP BY created_date
    ) USING (created_date)
)
SELECT
    year,
    year BETWEEN 2021 AND 2026 AS in_calendar,
    coalesce(sum(requests), 0)::BIGINT AS requests,
    count(requests)::INT AS days_with_requests,
    count(DISTINCT month(created_date)) FILTER (requests > 0)::INT AS months_with_requests,
    max(gap)::INT AS longest_gap_days,
    coalesce(sum(requests), 0) < 50 AS too_thin
FROM (
    SELECT *, count(*) FILTER (requests IS NULL) OVER (PARTITION BY year, stretch) AS gap FROM days
)
GROUP BY year
