-- One row per report and source field.
SELECT
    *,
    text IS NULL OR text IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
        '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) AS is_null_token,
    is_null_token OR regexp_full_match(
        text, '[\pZ\t-\r\x1c-\x1f\x85]*(None|nan)?[\pZ\t-\r\x1c-\x1f\x85]*'
    ) AS is_missing
FROM dumping_reports
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
