-- uses: fact_batch_release, fact_shipment, fact_adverse_event
WITH deliveries AS (
    SELECT batch_id, site_id, count(*) AS shipments_total, sum(quantity_units)::BIGINT AS units_total,
        max(ship_date) AS last_ship_date
    FROM fact_shipment
    GROUP BY ALL
),
serious AS (SELECT * FROM fact_adverse_event WHERE is_serious)
SELECT * FROM (
    SELECT batch_id, site_id, product_id, qc_status,
        (SELECT count(*) FROM serious e WHERE e.batch_id = d.batch_id) AS batch_sae_total,
        (SELECT count(*) FROM serious e WHERE e.batch_id = d.batch_id AND e.site_id = d.site_id) AS site_sae_total,
        shipments_total, units_total, last_ship_date
    FROM deliveries d
    JOIN fact_batch_release USING (batch_id)
)
WHERE qc_status <> 'Released' OR batch_sae_total > 0
