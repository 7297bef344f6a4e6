-- uses: fact_shipment, dim_date
SELECT carrier, year, quarter, count(*) AS shipments_total, count(*) FILTER (transit_days <= 5) AS on_time_shipments,
    sum(temperature_excursion_flag::INTEGER) / count(*) AS excursion_rate
FROM fact_shipment
LEFT JOIN dim_date ON date_key = ship_date_key
GROUP BY ALL
