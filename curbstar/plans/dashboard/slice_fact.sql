SELECT row_no, request_id, created_date, hour, zip_code, dumping_description
FROM classed_reports
WHERE year = 2025
    AND isodow(created_date) <= 5
    AND region IN ('NORTH', 'WEST')
    AND type_category IN ('Bulk', 'Hazardous')
    AND location_category = 'ROW'
    AND source_category = 'Digital'
