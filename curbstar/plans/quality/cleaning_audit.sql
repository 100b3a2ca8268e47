WITH usable AS (
    UNPIVOT (SELECT row_no, COLUMNS(* EXCLUDE (row_no)) IS NOT NULL AS "\0" FROM keyed_reports)
    ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE is_usable
),
present AS (
    SELECT *, if(is_missing, NULL, regexp_replace(
        text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+\z', '', 'g'
    )) AS stripped
    FROM raw_values
)
SELECT
    column_name,
    count(*) AS total_rows,
    count(*) FILTER (is_missing) AS missing,
    count(*) FILTER (stripped <> text) AS padded,
    count(stripped) FILTER (NOT is_usable) AS discarded,
    min(stripped) FILTER (NOT is_usable) AS discarded_example
FROM present
JOIN usable USING (row_no, column_name)
GROUP BY column_name
