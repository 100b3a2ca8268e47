SELECT DISTINCT violation_located_at, dumping_description, category_key
FROM keyed_reports
