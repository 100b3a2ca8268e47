SELECT
    request_id,
    CASE WHEN is_start THEN 'export' WHEN in_both THEN 'updated' ELSE 'inserted' END AS origin,
    update_id AS last_update_id,
    created_ts,
    method_received,
    status,
    police_precinct,
    council_district,
    zip_code,
    location_key,
    category_key
FROM request_states
WHERE is_final
