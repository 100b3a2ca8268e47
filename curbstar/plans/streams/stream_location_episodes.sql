WITH pauses AS (
    SELECT *, date_diff('second', lag(created_ts) OVER place, created_ts) AS pause
    FROM keyed_reports
    WHERE created_ts IS NOT NULL AND location_key <> 'UNKNOWN'
    WINDOW place AS (PARTITION BY location_key ORDER BY created_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 72 * 3600) OVER so_far AS episode
    FROM pauses
    WINDOW so_far AS (PARTITION BY location_key ORDER BY created_ts)
)
SELECT
    location_key,
    min(created_ts) AS episode_start,
    max(created_ts) AS episode_end,
    count(*) AS requests
FROM numbered
GROUP BY location_key, episode
