SELECT
    dumping_description AS dump_type,
    type_category,
    count(*) AS requests,
    count(*) / sum(count(*)) OVER () AS share,
    dense_rank() OVER (ORDER BY count(*) DESC)::INT AS volume_rank
FROM classed_reports
GROUP BY dumping_description, type_category
