SELECT
    file_name,
    accepted,
    count(record_no) AS loaded_records,
    data_lines - count(record_no) AS rejected_lines,
    count(record_no) - count(created_ts) AS undated_records,
    min(created_ts) AS first_created,
    max(created_ts) AS last_created
FROM csv_files
LEFT JOIN keyed_records USING (file_name)
GROUP BY file_name, accepted, data_lines
