WITH newest AS (
    SELECT *
    FROM keyed_updates
    WHERE request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT
    region,
    count(*) AS tracked_requests,
    nullif(count(*) FILTER (status_category = 'Open'), 0) AS open_backlog,
    nullif(count(*) FILTER (is_closed), 0) AS closed_requests,
    count(*) FILTER (is_closed) / count(*) AS closure_rate
FROM newest
LEFT JOIN status_classes USING (status)
GROUP BY region
