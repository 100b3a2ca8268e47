SELECT
    (slot // 24 + 1)::INT AS day_of_week,
    dayname(make_date(2024, 1, slot // 24 + 1)) AS day_of_week_name,
    (slot % 24)::INT AS hour,
    count(row_no) AS requests
FROM range(168) AS slots (slot)
LEFT JOIN keyed_reports ON slot = (isodow(created_ts) - 1) * 24 + hour
GROUP BY slot
