-- uses: dated_snapshots, fact_shipment, fact_batch_release
WITH latest AS (
    SELECT dc_id, product_id, snapshot_date, on_hand_qty FROM dated_snapshots
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY dc_id, product_id)
),
shipped AS (SELECT * FROM fact_shipment JOIN fact_batch_release USING (batch_id))
SELECT l.dc_id, l.product_id, snapshot_date, on_hand_qty, coalesce(sum(quantity_units), 0)::BIGINT AS units_shipped_90d,
    on_hand_qty::BIGINT * 90 / sum(quantity_units) AS days_of_cover
FROM latest l
LEFT JOIN shipped s
    ON s.dc_id = l.dc_id AND s.product_id = l.product_id AND ship_date > snapshot_date - 90
        AND ship_date <= snapshot_date
GROUP BY l.dc_id, l.product_id, snapshot_date, on_hand_qty
