-- uses: fact_shipment, fact_batch_release, dim_product, dim_distribution_center, dim_site, dim_date
SELECT shipment_id, ship_date, quantity_units, transit_days, year AS ship_year, quarter AS ship_quarter, is_weekend,
    dc_name, c.country AS dc_country, site_name, s.region AS site_region,
    qc_status, product_id, product_name, dosage_form
FROM fact_shipment
LEFT JOIN dim_date ON date_key = ship_date_key
LEFT JOIN dim_distribution_center c USING (dc_id)
LEFT JOIN dim_site s USING (site_id)
LEFT JOIN fact_batch_release USING (batch_id)
LEFT JOIN dim_product USING (product_id)
