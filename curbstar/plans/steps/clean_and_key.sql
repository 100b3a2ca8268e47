-- Cleans and keys the rows of $source, whose columns $own are not source fields.
WITH untokened AS (
    SELECT $own, CASE WHEN COLUMNS(* EXCLUDE ($own)) NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
        '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN COLUMNS(* EXCLUDE ($own)) END AS "\0"
    FROM $source
),
stripped AS (
    SELECT $own, nullif(nullif(nullif(regexp_replace(
        COLUMNS(* EXCLUDE ($own)), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+\z', '', 'g'
    ), ''), 'None'), 'nan') AS "\0"
    FROM untokened
),
numbers AS (
    SELECT *, nullif(nullif(try_cast(regexp_extract(
        COLUMNS('^(x_value|y_value|latitude|longitude|council_district)\z'),
        '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z'
    ) AS DOUBLE), 'inf'), '-inf') AS "\1_number"
    FROM stripped
),
typed AS (
    SELECT
        $own,
        request_id,
        CASE
            WHEN regexp_full_match(created_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                THEN try_strptime(created_date, '%m/%d/%Y %H:%M')
            WHEN regexp_full_match(created_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M')
                THEN try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p')
            WHEN regexp_full_match(created_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(created_date, '%Y-%m-%d %H:%M:%S')
        END AS created_ts,
        coalesce(method_received, 'Unknown') AS method_received,
        coalesce(status, 'Unknown') AS status,
        coalesce(location, 'Unknown') AS location,
        x_value_number AS x_value,
        y_value_number AS y_value,
        if(latitude_number = 0 AND longitude_number = 0, NULL, latitude_number) AS latitude,
        if(latitude_number = 0 AND longitude_number = 0, NULL, longitude_number) AS longitude,
        point_wkt,
        nullif(regexp_extract(zip_code, '\d{5}'), '') AS zip_code,
        if(council_district_number % 1 = 0, try_cast(council_district_number AS BIGINT), NULL)
            AS council_district,
        coalesce(police_precinct, 'Unknown') AS police_precinct,
        coalesce(violation_located_at, 'Unknown') AS violation_located_at,
        coalesce(dumping_description, 'Unknown') AS dumping_description
    FROM numbers
)
SELECT
    *,
    year(created_ts)::INT AS year,
    month(created_ts)::INT AS month,
    day(created_ts)::INT AS day,
    dayname(created_ts) AS weekday,
    hour(created_ts)::INT AS hour,
    created_ts::DATE AS created_date,
    police_precinct AS region,
    -- DuckDB has a capital sharp s where Unicode's full rules give SS.
    upper(replace(violation_located_at || '|' || dumping_description, 'ß', 'SS')) AS category_key,
    nullif(trim(regexp_replace(
        regexp_replace(upper(replace(location, 'ß', 'SS')), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g'
    )), '') AS address_key,
    if(longitude IS NULL, NULL, try_cast(round_even(latitude * 10000, 0) AS BIGINT)) AS lat_tick,
    if(latitude IS NULL, NULL, try_cast(round_even(longitude * 10000, 0) AS BIGINT)) AS lon_tick,
    regexp_replace((lat_tick * 0.0001)::VARCHAR, '0{1,3}\z', '') || ','
        || regexp_replace((lon_tick * 0.0001)::VARCHAR, '0{1,3}\z', '') AS geo_key,
    coalesce(geo_key, address_key) AS location_key
FROM typed
