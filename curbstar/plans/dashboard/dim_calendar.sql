SELECT
    calendar_date,
    year(calendar_date)::INT AS year,
    quarter(calendar_date)::INT AS quarter,
    month(calendar_date)::INT AS month,
    monthname(calendar_date) AS month_name,
    strftime(calendar_date, '%b') AS month_short,
    day(calendar_date)::INT AS day,
    isodow(calendar_date)::INT AS day_of_week,
    dayname(calendar_date) AS day_of_week_name,
    isodow(calendar_date) >= 6 AS is_weekend,
    weekofyear(calendar_date)::INT AS week_of_year,
    dayofyear(calendar_date)::INT AS day_of_year,
    strftime(calendar_date, '%Y-%m') AS year_month,
    strftime(calendar_date, '%Y%m')::INT AS year_month_num,
    'Q' || quarter(calendar_date) || ' ' || year(calendar_date) AS quarter_name,
    strftime(calendar_date, '%Y%m%d')::INT AS date_key,
    (SELECT nullif(count(*), 0) FROM keyed_reports WHERE created_date = calendar_date) AS requests
FROM calendar_days
