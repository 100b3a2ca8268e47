WITH judged AS (
    SELECT
        *,
        CASE
            WHEN request_id IS NULL THEN 'null_request_id'
            WHEN row_no > min(row_no) OVER (PARTITION BY request_id) THEN 'repeated_request_id'
            WHEN location_key IS NULL THEN 'null_location_key'
            ELSE 'published'
        END AS outcome
    FROM keyed_reports
)
SELECT
    row_no,
    request_id,
    outcome,
    location_key,
    category_key,
    if(outcome = 'published', first_value(violation_located_at) OVER category, NULL)
        AS violation_located_at,
    if(outcome = 'published', first_value(dumping_description) OVER category, NULL)
        AS dumping_description
FROM judged
WINDOW category AS (PARTITION BY outcome, category_key ORDER BY row_no)
