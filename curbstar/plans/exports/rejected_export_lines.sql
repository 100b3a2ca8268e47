SELECT
    file_name,
    record_no,
    CASE
        WHEN NOT accepted THEN 'refused_file'
        WHEN has_open_quote THEN 'unbalanced_quotes'
        WHEN len(fields) > width THEN 'surplus_fields'
    END AS reason,
    line_text
FROM csv_lines
JOIN csv_files USING (file_name)
WHERE record_no > 0 AND reason IS NOT NULL
