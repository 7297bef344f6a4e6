-- uses: typed_sites, typed_products, typed_centers, typed_batches, typed_shipments, typed_events, typed_snapshots
-- uses: feed_names
WITH lines AS (
    SELECT 'clinical_trial_sites' AS entity, json_array(site_id) AS key, true AS is_valid,
        landed_ts, source_file, line_no,
        json_array(site_name, country, region, therapeutic_area, principal_investigator, activation_date, status)
            AS content
    FROM typed_sites
    UNION ALL
    SELECT 'drug_products', json_array(product_id), true, landed_ts, source_file, line_no,
        json_array(product_name, ndc_code, dosage_form, strength_mg, therapeutic_area, is_active)
    FROM typed_products
    UNION ALL
    SELECT 'distribution_centers', json_array(dc_id), true, landed_ts, source_file, line_no,
        json_array(dc_name, country, region, capacity_units)
    FROM typed_centers
    UNION ALL
    SELECT 'drug_batches', json_array(batch_id), is_valid, landed_ts, source_file, line_no,
        json_array(product_id, manufacture_date, expiry_date, batch_size_units, qc_status, qc_release_date)
    FROM typed_batches
    UNION ALL
    SELECT 'shipments', json_array(shipment_id), is_valid, landed_ts, source_file, line_no,
        json_array(batch_id, dc_id, site_id, ship_date, received_date, quantity_units, carrier,
            temperature_excursion_flag)
    FROM typed_shipments
    UNION ALL
    SELECT 'adverse_events', json_array(event_id), is_valid, landed_ts, source_file, line_no,
        json_array(batch_id, site_id, report_date, severity, event_type, patient_age_band, patient_sex, reconciled_flag)
    FROM typed_events
    UNION ALL
    SELECT 'inventory_snapshots', json_array(snapshot_date, dc_id, product_id), is_valid,
        landed_ts, source_file, line_no,
        json_array(on_hand_qty, reorder_point)
    FROM typed_snapshots
),
judged AS (
    SELECT entity, is_valid, row_number() OVER arrival = 1 AS is_first,
        content::VARCHAR = first_value(content::VARCHAR) OVER arrival AS is_same
    FROM lines
    WINDOW arrival AS (PARTITION BY entity, key ORDER BY landed_ts, source_file, line_no)
)
SELECT entity,
    count(is_first) AS lines_in,
    count(*) FILTER (is_first AND is_valid) AS rows_kept,
    count(*) FILTER (is_first AND NOT is_valid) AS rows_dropped,
    count(*) FILTER (NOT is_first AND is_same) AS repeats_identical,
    count(*) FILTER (NOT is_first AND NOT is_same) AS repeats_conflicting
FROM feed_names
LEFT JOIN judged USING (entity)
GROUP BY entity
