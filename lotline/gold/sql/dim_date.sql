SELECT calendar_date, strftime(calendar_date, '%Y%m%d')::INTEGER AS date_key,
    year(calendar_date)::INTEGER AS year, quarter(calendar_date)::INTEGER AS quarter,
    month(calendar_date)::INTEGER AS month, monthname(calendar_date) AS month_name,
    dayname(calendar_date) AS day_of_week, isodow(calendar_date) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS calendar_date)
