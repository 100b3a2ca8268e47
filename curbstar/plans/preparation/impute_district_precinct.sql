SELECT
    row_no,
    filled_district AS council_district,
    CASE
        WHEN r.council_district IS NOT NULL THEN 'reported'
        WHEN map_district IS NOT NULL THEN 'imputed'
        ELSE unfilled_because
    END AS district_source,
    filled_precinct AS police_precinct,
    CASE
        WHEN r.police_precinct <> 'Unknown' THEN 'reported'
        WHEN map_precinct IS NOT NULL THEN 'imputed'
        ELSE unfilled_because
    END AS precinct_source
FROM filled_reports AS r
