-- uses: fact_shipment, fact_adverse_event, fact_inventory_snapshot
WITH activity AS (
    SELECT ship_date AS day FROM fact_shipment
    UNION ALL SELECT report_date FROM fact_adverse_event
    UNION ALL SELECT snapshot_date FROM fact_inventory_snapshot
)
SELECT calendar_date, strftime(calendar_date, '%Y%m%d')::INTEGER AS date_key,
    year(calendar_date)::INTEGER AS year, quarter(calendar_date)::INTEGER AS quarter,
    month(calendar_date)::INTEGER AS month, monthname(calendar_date) AS month_name,
    dayname(calendar_date) AS day_of_week, isodow(calendar_date) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS calendar_date FROM activity)
