WITH sizes AS (
    SELECT
        count(*) AS fact,
        count(DISTINCT created_date) AS dim_date,
        count(DISTINCT [location_key]) AS dim_location,
        count(DISTINCT [violation_located_at, dumping_description]) AS dim_category,
        count(DISTINCT method_received) AS dim_intake,
        count(DISTINCT status) AS dim_status
    FROM keyed_records
)
SELECT table_name, row_count, failed_gate IS NULL AS exported, failed_gate
FROM (UNPIVOT sizes ON COLUMNS(*) INTO NAME table_name VALUE row_count), record_gates
