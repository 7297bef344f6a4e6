-- uses: attributed_events, dim_product, dim_site
SELECT event_id, product_id, product_name, batch_id, report_date, severity, event_type, reconciled_flag, site_id,
    site_name, CASE WHEN s.site_id IS NOT NULL THEN 'REDACTED' END AS principal_investigator
FROM attributed_events
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_site s USING (site_id)
WHERE NOT is_serious
