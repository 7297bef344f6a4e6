-- uses: typed_batches, typed_shipments, typed_events, typed_snapshots
SELECT table_name, rule_name,
    CASE WHEN rule_name IN ('expiry_after_manufacture', 'received_after_shipped') THEN 'warn' ELSE 'drop' END AS action,
    rows_checked, rows_failed
FROM (
    SELECT 'silver_batches' AS table_name, count(*) AS rows_checked,
        unnest(['valid_batch_id', 'valid_qc_status', 'expiry_after_manufacture']) AS rule_name,
        unnest([
            count(*) FILTER (NOT valid_batch_id),
            count(*) FILTER (NOT valid_qc_status),
            count(*) FILTER (NOT expiry_after_manufacture)
        ]) AS rows_failed
    FROM typed_batches WHERE is_first
    UNION ALL
    SELECT 'silver_shipments', count(*),
        unnest(['valid_ids', 'positive_quantity', 'received_after_shipped']),
        unnest([
            count(*) FILTER (NOT valid_ids),
            count(*) FILTER (NOT positive_quantity),
            count(*) FILTER (NOT received_after_shipped)
        ])
    FROM typed_shipments WHERE is_first
    UNION ALL
    SELECT 'silver_adverse_events', count(*),
        unnest(['valid_event_id', 'valid_severity']),
        unnest([count(*) FILTER (NOT valid_event_id), count(*) FILTER (NOT valid_severity)])
    FROM typed_events WHERE is_first
    UNION ALL
    SELECT 'silver_inventory_snapshots', count(*), 'non_negative_qty', count(*) FILTER (NOT non_negative_qty)
    FROM typed_snapshots WHERE is_first
)
