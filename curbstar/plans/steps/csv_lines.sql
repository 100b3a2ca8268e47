-- The non-empty lines of the exports, split into fields. A header has record number 0.
SELECT
    file_name,
    line_text,
    row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS record_no,
    length(regexp_replace(line_text, '[^"]', '', 'g')) % 2 = 1 AS has_open_quote,
    list_transform(
        regexp_extract_all(
            if(record_no = 0, regexp_replace(line_text, '^\x{feff}', ''), line_text) || ',',
            '("(?:[^"]|"")*"|[^,]*),',
            1
        ),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM export_lines
WHERE line_text <> ''
