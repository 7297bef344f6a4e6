-- uses: fact_inventory_snapshot
WITH slices AS (
    SELECT 'product' AS level, * FROM fact_inventory_snapshot
    UNION ALL
    SELECT 'total', * REPLACE (NULL AS product_id) FROM fact_inventory_snapshot
)
SELECT level, product_id, snapshot_date AS latest_date,
    nullif(count(DISTINCT [dc_id]) FILTER (is_below_reorder), 0) AS dcs_below_reorder
FROM (SELECT * FROM slices QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY level, product_id))
GROUP BY ALL
