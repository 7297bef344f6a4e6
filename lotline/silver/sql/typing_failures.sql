-- uses: raw_cells
WITH targets (entity, column_name, target_type) AS (
    VALUES
        ('clinical_trial_sites', 'activation_date', 'date'),
        ('drug_products', 'strength_mg', 'int'),
        ('drug_products', 'is_active', 'boolean'),
        ('distribution_centers', 'capacity_units', 'int'),
        ('drug_batches', 'manufacture_date', 'date'),
        ('drug_batches', 'expiry_date', 'date'),
        ('drug_batches', 'batch_size_units', 'int'),
        ('drug_batches', 'qc_release_date', 'date'),
        ('shipments', 'ship_date', 'date'),
        ('shipments', 'received_date', 'date'),
        ('shipments', 'quantity_units', 'int'),
        ('shipments', 'temperature_excursion_flag', 'boolean'),
        ('adverse_events', 'report_date', 'date'),
        ('adverse_events', 'reconciled_flag', 'boolean'),
        ('inventory_snapshots', 'snapshot_date', 'date'),
        ('inventory_snapshots', 'on_hand_qty', 'int'),
        ('inventory_snapshots', 'reorder_point', 'int')
),
texts AS (
    SELECT entity, column_name, target_type, text, count(raw_cells.entity) AS lines,
        CASE
            WHEN coalesce(text, '') = '' THEN 'missing'
            WHEN target_type = 'date'
                AND TRY_CAST(regexp_extract(text, '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) IS NOT NULL
                    THEN 'valid'
            WHEN target_type = 'int'
                AND TRY_CAST(regexp_extract(text, '^ *([+-]?\d+) *$', 1) AS INTEGER) IS NOT NULL THEN 'valid'
            WHEN target_type = 'boolean' AND lower(trim(text, ' ')) IN ('true', 'false') THEN 'valid'
            ELSE 'invalid'
        END AS verdict
    FROM targets
    LEFT JOIN raw_cells USING (entity, column_name)
    GROUP BY entity, column_name, target_type, text
)
SELECT entity, column_name, target_type,
    coalesce(sum(lines) FILTER (verdict = 'missing'), 0)::BIGINT AS missing_values,
    coalesce(sum(lines) FILTER (verdict = 'valid'), 0)::BIGINT AS valid_values,
    coalesce(sum(lines) FILTER (verdict = 'invalid'), 0)::BIGINT AS invalid_values,
    first(text ORDER BY lines DESC, text) FILTER (verdict = 'invalid') AS top_invalid_text
FROM texts
GROUP BY ALL
