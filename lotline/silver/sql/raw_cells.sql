-- Every source value of the seven feeds, one per row.
SELECT 'clinical_trial_sites' AS entity, column_name, text
FROM clinical_trial_sites UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (landed_ts, source_file, line_no)))
UNION ALL
SELECT 'drug_products', column_name, text
FROM drug_products UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (landed_ts, source_file, line_no)))
UNION ALL
SELECT 'distribution_centers', column_name, text
FROM distribution_centers UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (landed_ts, source_file, line_no)))
UNION ALL
SELECT 'drug_batches', column_name, text
FROM drug_batches UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (landed_ts, source_file, line_no)))
UNION ALL
SELECT 'shipments', column_name, text
FROM shipments UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (landed_ts, source_file, line_no)))
UNION ALL
SELECT 'adverse_events', column_name, text
FROM adverse_events UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (landed_ts, source_file, line_no)))
UNION ALL
SELECT 'inventory_snapshots', column_name, text
FROM inventory_snapshots UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (landed_ts, source_file, line_no)))
