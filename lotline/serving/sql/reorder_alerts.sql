-- uses: fact_inventory_snapshot, dim_distribution_center, dim_product
SELECT dc_id, product_id, snapshot_date, dc_name, product_name, on_hand_qty, reorder_point,
    reorder_point - on_hand_qty AS shortfall_units
FROM fact_inventory_snapshot
LEFT JOIN dim_distribution_center USING (dc_id)
LEFT JOIN dim_product USING (product_id)
WHERE is_below_reorder AND snapshot_date = (SELECT max(snapshot_date) FROM fact_inventory_snapshot)
