SELECT day::DATE AS date_day, year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS month,
       strftime(day, '%U')::INT AS week_of_year, dayofmonth(day)::INT AS day_of_month,
       dayofweek(day)::INT + 1 AS day_of_week, dayofyear(day)::INT AS day_of_year,
       monthname(day) AS month_name, monthname(day)[:3] AS month_name_short,
       dayname(day) AS day_name, dayname(day)[:3] AS day_name_short,
       date_day::VARCHAR AS date_formatted, date_formatted[:7] AS year_month,
       format('{}-Q{}', year, quarter) AS year_quarter, format('W{}-{}', week_of_year, year) AS year_week,
       isodow(day) > 5 AS is_weekend, NOT is_weekend AS is_weekday, year AS fiscal_year, quarter AS fiscal_quarter
FROM generate_series(DATE '2018-01-01', DATE '2027-12-30', INTERVAL 1 DAY) days(day)
