SELECT unnest([
    'clinical_trial_sites', 'drug_products', 'distribution_centers', 'drug_batches',
    'shipments', 'adverse_events', 'inventory_snapshots'
]) AS entity
