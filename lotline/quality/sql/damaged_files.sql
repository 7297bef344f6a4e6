SELECT entity, landed_ts, source_file, count(*) AS lines_total,
    count(*) - count(DISTINCT line_no) AS lines_repeated,
    max(line_no) - min(line_no) + 1 - count(DISTINCT line_no) AS lines_missing
FROM (
    SELECT 'clinical_trial_sites' AS entity, landed_ts, source_file, line_no FROM clinical_trial_sites
    UNION ALL SELECT 'drug_products', landed_ts, source_file, line_no FROM drug_products
    UNION ALL SELECT 'distribution_centers', landed_ts, source_file, line_no FROM distribution_centers
    UNION ALL SELECT 'drug_batches', landed_ts, source_file, line_no FROM drug_batches
    UNION ALL SELECT 'shipments', landed_ts, source_file, line_no FROM shipments
    UNION ALL SELECT 'adverse_events', landed_ts, source_file, line_no FROM adverse_events
    UNION ALL SELECT 'inventory_snapshots', landed_ts, source_file, line_no FROM inventory_snapshots
)
GROUP BY ALL
HAVING lines_repeated > 0 OR lines_missing > 0
