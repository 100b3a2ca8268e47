SELECT DISTINCT
    dense_rank() OVER (ORDER BY region, council_district, zip_code) AS geography_key,
    region,
    council_district,
    zip_code,
    'Port Quillan' AS city,
    'ZZ' AS state
FROM keyed_reports
