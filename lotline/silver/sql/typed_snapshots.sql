SELECT *,
    coalesce(on_hand_qty >= 0, false) AS non_negative_qty,
    non_negative_qty AS is_valid,
    row_number() OVER (PARTITION BY snapshot_date, dc_id, product_id ORDER BY landed_ts, source_file, line_no) = 1
        AS is_first
FROM (
    SELECT
        TRY_CAST(regexp_extract(snapshot_date, '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS snapshot_date,
        nullif(dc_id, '') AS dc_id,
        nullif(product_id, '') AS product_id,
        TRY_CAST(regexp_extract(on_hand_qty, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS on_hand_qty,
        TRY_CAST(regexp_extract(reorder_point, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS reorder_point,
        landed_ts, source_file, line_no
    FROM inventory_snapshots
)
