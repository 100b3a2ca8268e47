WITH versions AS (
    SELECT * EXCLUDE (row_no), count(*) AS copies, min(row_no) AS first_copy
    FROM keyed_reports
    WHERE request_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    request_id,
    sum(copies)::BIGINT AS reports,
    count(*) AS versions,
    min(first_copy) AS first_row_no,
    CASE
        WHEN count(*) = 1 THEN 'copied'
        WHEN count(DISTINCT (created_ts, location_key)) = 1 THEN 'revised'
        ELSE 'reused'
    END AS cause
FROM versions
GROUP BY request_id
HAVING reports > 1
