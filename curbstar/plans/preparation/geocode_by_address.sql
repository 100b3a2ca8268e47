WITH suggestions AS (
    SELECT
        address_key,
        geo_key AS suggested_geo_key,
        sum(count(*)) OVER (PARTITION BY address_key)::BIGINT AS donors,
        count(*) AS agreeing_donors
    FROM keyed_reports
    WHERE geo_key IS NOT NULL AND address_key <> 'UNKNOWN'
    GROUP BY address_key, geo_key
    QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY count(*) DESC, geo_key) = 1
)
SELECT
    row_no,
    address_key,
    suggested_geo_key,
    coalesce(donors, 0) AS donors,
    coalesce(agreeing_donors, 0) AS agreeing_donors
FROM keyed_reports
LEFT JOIN suggestions USING (address_key)
WHERE geo_key IS NULL
