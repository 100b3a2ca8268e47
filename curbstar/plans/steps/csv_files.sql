-- Each export's header, split into names and judged.
WITH known (field, header, required) AS (
    VALUES
        ('request_id', 'Service Request Number', true),
        ('created_date', 'Created Date', true),
        ('method_received', 'Method Received', false),
        ('status', 'Status', false),
        ('location', 'Location', true),
        ('x_value', 'X_Value', false),
        ('y_value', 'Y_Value', false),
        ('latitude', 'Latitude', true),
        ('longitude', 'Longitude', true),
        ('point_wkt', 'Latitude/Longitude', false),
        ('zip_code', 'ZIP Code', true),
        ('council_district', 'Council District', true),
        ('police_precinct', 'Police Precinct', true),
        ('community_area', 'Community Reporting Area', false),
        ('violation_located_at', 'Where is the Violation located?', true),
        ('dumping_description', 'Choose a description of the Dumping', true)
),
headers AS (
    SELECT
        file_name,
        [
            CASE name
                WHEN 'Where is the Illegal Dumping Violation located?'
                    THEN 'Where is the Violation located?'
                WHEN 'Choose a description of the Illegal Dumping'
                    THEN 'Choose a description of the Dumping'
                ELSE name
            END
            FOR name IN coalesce(arg_min(fields, record_no), [])
        ] AS names,
        coalesce(max(record_no), 0) AS data_lines
    FROM (SELECT DISTINCT file_name FROM export_lines)
    LEFT JOIN csv_lines USING (file_name)
    GROUP BY file_name
),
bound AS (
    SELECT *, list_position(names, header) AS place FROM headers, known
)
SELECT
    file_name,
    data_lines,
    len(names) AS width,
    map(list(field ORDER BY field), list(place ORDER BY field)) AS places,
    coalesce(string_agg(field, ',' ORDER BY field) FILTER (place IS NULL AND required), '')
        AS missing_required,
    coalesce(string_agg(field, ',' ORDER BY field) FILTER (place IS NULL AND NOT required), '')
        AS missing_optional,
    missing_required = '' AS accepted,
    (
        SELECT coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '')
        FROM unnest(names) AS given (name)
        WHERE name NOT IN (SELECT header FROM known)
    ) AS extra_headers
FROM bound
GROUP BY file_name, data_lines, names
