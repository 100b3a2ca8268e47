SELECT
    row_number() OVER (ORDER BY count(*) DESC, zip_code)::INT AS hotspot_rank,
    zip_code,
    count(*) AS requests,
    count(*) / (SELECT count(*) FROM keyed_reports) AS share
FROM keyed_reports
WHERE zip_code IS NOT NULL
GROUP BY zip_code
QUALIFY hotspot_rank <= 10
