WITH shares AS (
    SELECT
        year,
        source_category,
        count(*) AS requests,
        count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
    FROM classed_reports
    WHERE year BETWEEN 2021 AND 2026
    GROUP BY year, source_category
)
SELECT own.*, earlier.share AS prior_year_share
FROM shares AS own
LEFT JOIN shares AS earlier
    ON earlier.year = own.year - 1 AND earlier.source_category = own.source_category
