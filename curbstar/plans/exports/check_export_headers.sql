SELECT file_name, accepted, missing_required, missing_optional, extra_headers, data_lines
FROM csv_files
