WITH states AS (
    SELECT
        * REPLACE (coalesce(is_closed, false) AS is_closed),
        dense_rank() OVER (PARTITION BY request_id ORDER BY updated_at, update_id) AS step
    FROM keyed_updates
    LEFT JOIN status_classes USING (status)
    WHERE request_id IS NOT NULL
),
requests AS (
    SELECT
        last(region ORDER BY step) AS region,
        min(updated_at) FILTER (is_closed) AS closed_at,
        date_diff('second', last(created_ts ORDER BY step), closed_at) AS seconds,
        max(step) FILTER (NOT is_closed) > min(step) FILTER (is_closed) AS reopened
    FROM states
    GROUP BY request_id
)
SELECT
    region,
    count(*) AS requests,
    count(closed_at) AS closed_requests,
    count(*) FILTER (reopened) AS reopened_requests,
    avg(seconds) FILTER (seconds >= 0) / 86400 AS mean_days_to_close,
    avg((seconds <= 10 * 86400)::INT) FILTER (seconds >= 0) AS on_time_share
FROM requests
GROUP BY region
