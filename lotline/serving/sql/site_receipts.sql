-- uses: fact_shipment, dim_site
WITH received AS (SELECT * FROM fact_shipment WHERE received_date IS NOT NULL)
SELECT site_id, site_name, country, 'REDACTED' AS principal_investigator, count(shipment_id) AS shipments_received,
    coalesce(sum(quantity_units), 0)::BIGINT AS units_received, max(received_date) AS last_received_date
FROM dim_site
LEFT JOIN received USING (site_id)
WHERE site_id IS NOT NULL
GROUP BY site_id, site_name, country
UNION ALL
SELECT NULL, NULL, NULL, NULL, count(*), sum(quantity_units)::BIGINT, max(received_date)
FROM received
ANTI JOIN dim_site USING (site_id)
HAVING count(*) > 0
