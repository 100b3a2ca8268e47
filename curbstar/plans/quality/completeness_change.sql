WITH steps AS (
    SELECT 'cleaned' AS step, * FROM filled_reports
    UNION ALL
    SELECT 'imputed', * REPLACE (filled_zip AS zip_code, filled_district AS council_district)
    FROM filled_reports
),
complete AS (
    UNPIVOT (
        SELECT step, 100 * count(COLUMNS(* EXCLUDE (step))) / count(step) AS "\0"
        FROM steps
        GROUP BY step
    ) ON COLUMNS(* EXCLUDE (step)) INTO NAME column_name VALUE percent
)
SELECT
    column_name,
    raw_null_pct,
    max(percent) FILTER (step = 'cleaned') AS cleaned_complete_pct,
    max(percent) FILTER (step = 'imputed') AS imputed_complete_pct
FROM (
    SELECT column_name, 100 * count(*) FILTER (is_null_token) / count(*) AS raw_null_pct
    FROM raw_values
    GROUP BY column_name
)
LEFT JOIN complete USING (column_name)
GROUP BY column_name, raw_null_pct
