-- Reports with the classes of their four labels.
SELECT
    r.*,
    coalesce(violation_type, 'Other') AS violation_type,
    coalesce(type_category, 'Other') AS type_category,
    coalesce(location_category, 'Other') AS location_category,
    coalesce(status_category, 'Other') AS status_category,
    coalesce(is_closed, false) AS is_closed,
    coalesce(source_category, 'Other') AS source_category
FROM keyed_reports AS r
LEFT JOIN material_classes ON dump_type = dumping_description
LEFT JOIN site_classes ON location_type = violation_located_at
LEFT JOIN status_classes USING (status)
LEFT JOIN channel_classes ON source_name = method_received
