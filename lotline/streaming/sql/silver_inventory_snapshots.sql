-- uses: typed_snapshots
SELECT snapshot_date, dc_id, product_id, on_hand_qty, reorder_point, 'WMS' AS _source_system, landed_ts AS _valid_from
FROM typed_snapshots
WHERE is_first AND is_valid
