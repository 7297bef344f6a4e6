-- uses: silver_batches, fact_shipment, fact_adverse_event
WITH shipped AS (
    SELECT batch_id, product_id, qc_status, count(shipment_id) AS shipments_total,
        coalesce(sum(quantity_units), 0)::BIGINT AS units_shipped,
        (batch_size_units - coalesce(sum(quantity_units), 0))::BIGINT AS units_remaining,
        count(*) FILTER (ship_date < qc_release_date) AS shipped_before_release,
        count(*) FILTER (ship_date > expiry_date) AS shipped_after_expiry,
        count(*) FILTER (temperature_excursion_flag) AS excursions_total
    FROM silver_batches
    LEFT JOIN fact_shipment USING (batch_id)
    GROUP BY batch_id, product_id, qc_status, batch_size_units
)
SELECT *,
    (SELECT count(*) FROM fact_adverse_event e WHERE e.batch_id = b.batch_id) AS events_total,
    (SELECT count(*) FROM fact_adverse_event e WHERE e.batch_id = b.batch_id AND is_serious) AS sae_total
FROM shipped b
