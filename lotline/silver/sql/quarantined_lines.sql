-- uses: typed_batches, typed_shipments, typed_events, typed_snapshots
SELECT 'silver_batches' AS table_name, landed_ts, source_file, line_no,
    concat_ws(',', if(valid_batch_id, NULL, 'valid_batch_id'), if(valid_qc_status, NULL, 'valid_qc_status'))
        AS failed_rules,
    count(*) FILTER (is_valid) OVER (PARTITION BY batch_id) AS hidden_valid_lines
FROM typed_batches QUALIFY is_first AND NOT is_valid
UNION ALL
SELECT 'silver_shipments', landed_ts, source_file, line_no,
    concat_ws(',', if(positive_quantity, NULL, 'positive_quantity'), if(valid_ids, NULL, 'valid_ids')),
    count(*) FILTER (is_valid) OVER (PARTITION BY shipment_id)
FROM typed_shipments QUALIFY is_first AND NOT is_valid
UNION ALL
SELECT 'silver_adverse_events', landed_ts, source_file, line_no,
    concat_ws(',', if(valid_event_id, NULL, 'valid_event_id'), if(valid_severity, NULL, 'valid_severity')),
    count(*) FILTER (is_valid) OVER (PARTITION BY event_id)
FROM typed_events QUALIFY is_first AND NOT is_valid
UNION ALL
SELECT 'silver_inventory_snapshots', landed_ts, source_file, line_no, 'non_negative_qty',
    count(*) FILTER (is_valid) OVER (PARTITION BY snapshot_date, dc_id, product_id)
FROM typed_snapshots QUALIFY is_first AND NOT is_valid
