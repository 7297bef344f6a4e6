-- uses: silver_inventory_snapshots
SELECT snapshot_date, strftime(snapshot_date, '%Y%m%d')::INTEGER AS snapshot_date_key, dc_id, product_id,
    on_hand_qty, reorder_point, on_hand_qty < reorder_point AS is_below_reorder
FROM silver_inventory_snapshots
