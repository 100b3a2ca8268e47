WITH reported AS (
    SELECT date_trunc('week', created_date)::DATE AS week_start, row_no
    FROM keyed_reports
    WHERE year BETWEEN 2021 AND 2026
),
weeks AS (
    SELECT week_start, count(row_no) AS requests, month(week_start) IN (6, 7, 8) AS is_summer
    FROM (
        SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
        FROM reported
    ) AS every_week (week_start)
    LEFT JOIN reported USING (week_start)
    GROUP BY week_start
)
SELECT
    *,
    avg(requests) OVER (PARTITION BY is_summer) AS season_mean,
    requests / nullif(season_mean, 0) AS ratio_to_season
FROM weeks
