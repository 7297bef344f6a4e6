-- uses: dated_snapshots
SELECT dc_id, product_id, snapshot_date, on_hand_qty, reorder_point, coalesce(is_below_reorder, false) AS alert_open
FROM dated_snapshots
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY dc_id, product_id)
