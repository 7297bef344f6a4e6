-- uses: fact_shipment, fact_batch_release, dim_product, dim_site, dim_date
SELECT p.dosage_form AS product_dosage_form, t.region AS site_region, d.quarter AS date_quarter,
    sum(s.temperature_excursion_flag::INTEGER) / count(*) AS excursion_rate
FROM fact_shipment s
LEFT JOIN fact_batch_release b USING (batch_id)
LEFT JOIN dim_product p USING (product_id)
LEFT JOIN dim_site t USING (site_id)
LEFT JOIN dim_date d ON d.date_key = s.ship_date_key
GROUP BY ALL
