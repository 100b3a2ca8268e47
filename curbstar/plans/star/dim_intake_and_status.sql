SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY label) AS sort_order
FROM (
    SELECT 'dim_intake' AS table_name, method_received AS label FROM keyed_reports
    UNION
    SELECT 'dim_status', status FROM keyed_reports
)
