SELECT
    count(*) AS total_rows,
    -- The six labels are never null, and the filing time and its five parts are null together.
    (
        6 * count(*) + 6 * count(created_ts) + count(request_id) + count(x_value) + count(y_value)
        + count(latitude) + count(longitude) + count(point_wkt) + count(filled_zip)
        + count(filled_district)
    ) / nullif(20 * count(*), 0) AS completeness,
    count(*) FILTER (
        coalesce(filled_district BETWEEN 1 AND 7, true)
        AND coalesce(latitude BETWEEN 39.9 AND 41.3, true)
        AND coalesce(longitude BETWEEN -132.1 AND -130.9, true)
    ) / nullif(count(*), 0) AS accuracy,
    count(*) FILTER (
        regexp_full_match(request_id, '\d\d-\d{8}')
        AND filled_precinct IN ('NORTH', 'SOUTH', 'EAST', 'WEST', 'SOUTHWEST', 'Unknown')
    ) / nullif(count(*), 0) AS consistency,
    count(DISTINCT request_id) / nullif(count(*), 0) AS uniqueness,
    max(created_date) AS latest_date
FROM filled_reports
