-- Each request's first exported row and its newest update; is_final marks the one that counts.
WITH states AS (
    SELECT *, true AS is_start
    FROM keyed_reports
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY row_no) = 1
    UNION ALL BY NAME
    SELECT *, false AS is_start
    FROM keyed_updates
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT
    *,
    count(*) OVER (PARTITION BY request_id) = 2 AS in_both,
    NOT (is_start AND in_both) AS is_final
FROM states
WHERE request_id IS NOT NULL
