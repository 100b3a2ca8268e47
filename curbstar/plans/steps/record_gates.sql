-- The first gate that the star of the CSV records fails. The other two gates cannot fail.
SELECT
    CASE
        WHEN count(*) > count(DISTINCT [request_id]) THEN 'fact_grain'
        WHEN count(*) > count(location_key) THEN 'null_location_key'
        WHEN count(DISTINCT [violation_located_at, dumping_description])
            > count(DISTINCT category_key) THEN 'dim_category_unique'
    END AS failed_gate
FROM keyed_records
