-- uses: fact_shipment, fact_adverse_event, fact_batch_release, fact_inventory_snapshot, dim_date, dim_product
-- uses: dim_distribution_center
WITH links (table_name, column_name, parent_table, rows_checked, matched) AS (
    SELECT 'fact_shipment', 'ship_date_key', 'dim_date', count(*), count(date_key)
    FROM fact_shipment LEFT JOIN dim_date ON date_key = ship_date_key
    UNION ALL
    SELECT 'fact_adverse_event', 'report_date_key', 'dim_date', count(*), count(date_key)
    FROM fact_adverse_event LEFT JOIN dim_date ON date_key = report_date_key
    UNION ALL
    SELECT 'fact_inventory_snapshot', 'snapshot_date_key', 'dim_date', count(*), count(date_key)
    FROM fact_inventory_snapshot LEFT JOIN dim_date ON date_key = snapshot_date_key
    UNION ALL
    SELECT 'fact_batch_release', 'product_id', 'dim_product', count(*), count(p.product_id)
    FROM fact_batch_release LEFT JOIN dim_product p USING (product_id)
    UNION ALL
    SELECT 'fact_inventory_snapshot', 'product_id', 'dim_product', count(*), count(p.product_id)
    FROM fact_inventory_snapshot LEFT JOIN dim_product p USING (product_id)
    UNION ALL
    SELECT 'fact_inventory_snapshot', 'dc_id', 'dim_distribution_center', count(*), count(c.dc_id)
    FROM fact_inventory_snapshot LEFT JOIN dim_distribution_center c USING (dc_id)
)
SELECT * EXCLUDE (matched), rows_checked - matched AS orphan_rows, rows_checked = matched AS passed FROM links
