SELECT DISTINCT
    created_date,
    year,
    month AS month_number,
    monthname(created_date) AS month_name,
    (isodow(created_date) - 1)::INT AS day_of_week_number,
    weekday AS day_of_week_name,
    weekofyear(created_date)::INT AS week_of_year
FROM keyed_reports
WHERE created_date IS NOT NULL
