SELECT
    zip_code,
    make_date(year, month, 1) AS month_start,
    count(*) FILTER (is_start) AS requests_before,
    count(*) FILTER (is_final) AS requests_after,
    count(*) FILTER (is_final AND status_category = 'Open') AS open_after
FROM request_states
LEFT JOIN status_classes USING (status)
GROUP BY 1, 2
