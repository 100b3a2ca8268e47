SELECT
    region,
    count(*) AS requests,
    count(zip_code) AS with_reported_zip,
    count(filled_zip) AS with_filled_zip,
    count(*) / sum(count(*)) OVER () AS true_share,
    count(zip_code) / nullif(sum(count(zip_code)) OVER (), 0) AS share_if_dropped,
    count(filled_zip) / nullif(sum(count(filled_zip)) OVER (), 0) AS share_if_imputed
FROM filled_reports
GROUP BY region
