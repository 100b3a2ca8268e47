SELECT
    row_no,
    request_id,
    filled_zip AS zip_code,
    CASE
        WHEN r.zip_code IS NOT NULL THEN 'reported'
        WHEN map_zip IS NOT NULL THEN 'imputed'
        ELSE unfilled_because
    END AS zip_source
FROM filled_reports AS r
