WITH fact_keys AS (
    SELECT
        fact_source,
        unnest(['calendar', 'location', 'category', 'intake', 'status', 'geography'])
            AS relationship,
        unnest([
            created_date::VARCHAR, location_key, category_key, method_received, status,
            concat(council_district, '/', zip_code, '/', region)
        ]) AS key
    FROM (
        SELECT 'dumping_reports' AS fact_source, * FROM keyed_reports
        UNION ALL BY NAME
        SELECT 'report_updates' AS fact_source, * FROM keyed_updates
    )
),
members AS (
    SELECT relationship, key, true AS listed
    FROM fact_keys
    WHERE fact_source = 'dumping_reports' AND relationship <> 'calendar'
    UNION
    SELECT 'calendar', calendar_date::VARCHAR, true FROM calendar_days
)
SELECT
    fact_source,
    relationship,
    count(*) AS fact_rows,
    count(*) - count(key) AS null_keys,
    count(key) FILTER (listed IS NULL) AS orphan_rows,
    count(DISTINCT key) FILTER (listed IS NULL) AS orphan_values
FROM fact_keys
LEFT JOIN members USING (relationship, key)
GROUP BY fact_source, relationship
