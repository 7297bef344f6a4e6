SELECT 'clinical_trial_sites' AS entity, [nullif(site_id, '')] AS key, landed_ts FROM clinical_trial_sites
UNION ALL SELECT 'drug_products', [nullif(product_id, '')], landed_ts FROM drug_products
UNION ALL SELECT 'distribution_centers', [nullif(dc_id, '')], landed_ts FROM distribution_centers
UNION ALL SELECT 'drug_batches', [nullif(batch_id, '')], landed_ts FROM drug_batches
UNION ALL SELECT 'shipments', [nullif(shipment_id, '')], landed_ts FROM shipments
UNION ALL SELECT 'adverse_events', [nullif(event_id, '')], landed_ts FROM adverse_events
UNION ALL
SELECT 'inventory_snapshots', [nullif(snapshot_date, ''), nullif(dc_id, ''), nullif(product_id, '')], landed_ts
FROM inventory_snapshots
