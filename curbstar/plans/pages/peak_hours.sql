SELECT
    slot::INT AS hour,
    count(row_no) AS requests,
    count(row_no) / nullif(sum(count(row_no)) OVER (), 0) AS share,
    dense_rank() OVER (ORDER BY count(row_no) DESC)::INT AS volume_rank
FROM range(24) AS slots (slot)
LEFT JOIN keyed_reports ON slot = hour
GROUP BY slot
