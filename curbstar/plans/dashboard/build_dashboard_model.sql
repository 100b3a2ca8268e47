WITH sizes AS (
    SELECT
        count(DISTINCT (filled_precinct, filled_district, filled_zip)) AS dim_geography,
        count(DISTINCT dumping_description) AS dim_dump_type,
        count(DISTINCT violation_located_at) AS dim_dump_location,
        count(DISTINCT status) AS dim_status_class,
        count(DISTINCT method_received) AS dim_request_source
    FROM filled_reports
)
SELECT table_name, row_count, row_count AS members_used, 0::BIGINT AS unmatched_facts
FROM (UNPIVOT sizes ON COLUMNS(*) INTO NAME table_name VALUE row_count)
UNION ALL
SELECT
    'dim_calendar',
    (SELECT count(*) FROM calendar_days),
    count(DISTINCT calendar_date),
    count(*) - count(calendar_date)
FROM filled_reports
LEFT JOIN calendar_days ON calendar_date = created_date
UNION ALL
SELECT 'fact_keyed', count(*), NULL, NULL FROM filled_reports
