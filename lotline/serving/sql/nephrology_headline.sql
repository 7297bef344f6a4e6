-- uses: fact_batch_release, fact_shipment, fact_adverse_event, fact_inventory_snapshot, dim_product
-- uses: dim_distribution_center
WITH products AS (SELECT product_id FROM dim_product WHERE therapeutic_area = 'Nephrology'),
centers AS (SELECT dc_id FROM dim_distribution_center WHERE region = 'Boreal'),
batches AS (SELECT * FROM fact_batch_release JOIN products USING (product_id)),
shipped AS (
    SELECT * FROM fact_shipment JOIN batches USING (batch_id) JOIN centers USING (dc_id)
    WHERE ship_date BETWEEN DATE '2026-01-01' AND DATE '2026-11-30'
),
reported AS (
    SELECT * FROM fact_adverse_event JOIN batches USING (batch_id)
    WHERE report_date BETWEEN DATE '2026-01-01' AND DATE '2026-11-30' AND severity IN ('Severe', 'SAE')
),
stock AS (
    SELECT * FROM fact_inventory_snapshot JOIN products USING (product_id) JOIN centers USING (dc_id)
    WHERE snapshot_date BETWEEN DATE '2026-01-01' AND DATE '2026-11-30'
)
SELECT
    (SELECT avg(is_released::INTEGER) FROM batches) AS release_rate,
    (SELECT avg(days_to_release) FROM batches) AS avg_days_to_release,
    (SELECT sum(temperature_excursion_flag::INTEGER) / count(*) FROM shipped) AS excursion_rate,
    (SELECT avg(is_serious::INTEGER) FROM reported) AS sae_rate,
    (SELECT count(*) FROM shipped WHERE transit_days <= 5) AS on_time_shipments,
    (
        SELECT nullif(count(DISTINCT dc_id), 0) FROM stock
        WHERE is_below_reorder AND snapshot_date = (SELECT max(snapshot_date) FROM stock)
    ) AS dcs_below_reorder
