WITH cleaned AS (
    SELECT * EXCLUDE (
        row_no, created_date, region, category_key, address_key, lat_tick, lon_tick, geo_key,
        location_key
    )
    FROM keyed_reports
),
figures AS (
    SELECT
        count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM cleaned WHERE COLUMNS(*) IS NOT NULL) AS rows_with_nulls,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cleaned)) AS duplicate_rows
    FROM cleaned
),
percentages AS (
    SELECT
        column_name,
        round_even(10000 * (total_rows - filled) / nullif(total_rows, 0), 0) / 100 AS missing_pct,
        total_rows,
        count(*) OVER ()::INT AS total_columns,
        round_even(10000 * rows_with_nulls / nullif(total_rows, 0), 0) / 100 AS rows_with_nulls_pct,
        duplicate_rows
    FROM figures, (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM cleaned) ON COLUMNS(*)
        INTO NAME column_name VALUE filled
    )
)
SELECT row_number() OVER (ORDER BY missing_pct DESC, column_name)::INT AS missing_rank, *
FROM percentages
QUALIFY missing_rank <= 5
