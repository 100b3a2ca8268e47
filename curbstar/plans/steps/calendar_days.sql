-- Every day of the default calendar.
SELECT day::DATE AS calendar_date
FROM generate_series(DATE '2021-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days (day)
