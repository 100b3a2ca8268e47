SELECT
    (slot // 24 + 1)::INT AS day_of_week,
    (slot % 24)::INT AS hour,
    count(row_no) AS requests,
    (sum(count(row_no)) OVER (PARTITION BY slot % 24) - requests) / 6 AS comparable_mean,
    requests / nullif(comparable_mean, 0) AS spike_ratio
FROM range(168) AS slots (slot)
LEFT JOIN keyed_reports ON slot = (isodow(created_ts) - 1) * 24 + hour
GROUP BY slot
