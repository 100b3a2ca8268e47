-- Runs of consecutive updates in which a request kept its status.
WITH changes AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER request AS changed
    FROM (SELECT DISTINCT request_id, updated_at, update_id, status FROM keyed_updates)
    WHERE request_id IS NOT NULL
    WINDOW request AS (PARTITION BY request_id ORDER BY updated_at, update_id)
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER so_far::INT AS spell_no
    FROM changes
    WINDOW so_far AS (PARTITION BY request_id ORDER BY updated_at, update_id)
)
SELECT
    request_id,
    spell_no,
    status,
    min(updated_at) AS valid_from,
    lead(min(updated_at)) OVER (PARTITION BY request_id ORDER BY spell_no) AS valid_to,
    valid_to IS NULL AS is_current,
    count(*) AS updates
FROM numbered
GROUP BY request_id, spell_no, status
