SELECT file_name, record_no, CASE WHEN COLUMNS(* EXCLUDE (file_name, record_no)) NOT IN (
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
) THEN COLUMNS(* EXCLUDE (file_name, record_no)) END AS "\0"
FROM csv_records
