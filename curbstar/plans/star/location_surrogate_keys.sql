SELECT row_no, location_key, dense_rank() OVER (ORDER BY location_key NULLS LAST) AS location_id
FROM keyed_reports
