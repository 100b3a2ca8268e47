WITH gaps AS (
    SELECT location_key, date_diff('second', lag(created_ts) OVER place, created_ts) AS gap
    FROM keyed_reports
    WHERE created_ts IS NOT NULL AND location_key <> 'UNKNOWN'
    WINDOW place AS (PARTITION BY location_key ORDER BY created_ts)
)
SELECT
    location_key,
    count(*) AS requests,
    median(gap)::DOUBLE AS median_gap_seconds,
    max(gap) AS longest_gap_seconds,
    count(*) FILTER (gap <= 30 * 86400) AS quick_repeats
FROM gaps
GROUP BY location_key
HAVING count(*) >= 2
