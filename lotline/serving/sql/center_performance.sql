-- uses: fact_shipment, dim_distribution_center
SELECT if(grouping(dc_id) = 0, 'center', 'country') AS level, country, dc_id, dc_name, count(*) AS shipments_total,
    count(*) FILTER (transit_days <= 5) / count(*) AS on_time_rate,
    sum(temperature_excursion_flag::INTEGER) / count(*) AS excursion_rate
FROM fact_shipment
LEFT JOIN dim_distribution_center USING (dc_id)
GROUP BY GROUPING SETS ((country, dc_id, dc_name), (country))
