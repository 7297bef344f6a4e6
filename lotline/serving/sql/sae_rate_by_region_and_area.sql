-- uses: attributed_events, dim_site, dim_product
SELECT s.region AS site_region, p.therapeutic_area AS product_area, count(*) AS events_total,
    count(*) FILTER (is_serious) AS sae_total, avg(is_serious::INTEGER) AS sae_rate
FROM attributed_events
LEFT JOIN dim_site s USING (site_id)
LEFT JOIN dim_product p USING (product_id)
GROUP BY ALL
