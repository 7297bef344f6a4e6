-- uses: dated_snapshots
WITH marked AS (
    SELECT *,
        min(snapshot_date) FILTER (NOT is_below_reorder)
            OVER (PARTITION BY dc_id, product_id ORDER BY snapshot_date DESC) AS recovered_date
    FROM dated_snapshots
)
SELECT dc_id, product_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date, count(*) AS snapshots,
    count(*) FILTER (on_hand_qty = 0) AS stockout_snapshots, min(on_hand_qty) AS min_on_hand, recovered_date
FROM marked
WHERE is_below_reorder
GROUP BY dc_id, product_id, recovered_date
