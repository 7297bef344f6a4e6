-- uses: fact_inventory_snapshot
SELECT * FROM fact_inventory_snapshot WHERE snapshot_date IS NOT NULL AND dc_id IS NOT NULL AND product_id IS NOT NULL
