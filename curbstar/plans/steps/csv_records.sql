-- The well-formed lines of accepted exports, with their fields bound by header.
SELECT
    file_name,
    record_no,
    fields[places['request_id']] AS request_id,
    fields[places['created_date']] AS created_date,
    fields[places['method_received']] AS method_received,
    fields[places['status']] AS status,
    fields[places['location']] AS location,
    fields[places['x_value']] AS x_value,
    fields[places['y_value']] AS y_value,
    fields[places['latitude']] AS latitude,
    fields[places['longitude']] AS longitude,
    fields[places['point_wkt']] AS point_wkt,
    fields[places['zip_code']] AS zip_code,
    fields[places['council_district']] AS council_district,
    fields[places['police_precinct']] AS police_precinct,
    fields[places['community_area']] AS community_area,
    fields[places['violation_located_at']] AS violation_located_at,
    fields[places['dumping_description']] AS dumping_description
FROM csv_lines
JOIN csv_files USING (file_name)
WHERE accepted AND record_no > 0 AND NOT has_open_quote AND len(fields) <= width
