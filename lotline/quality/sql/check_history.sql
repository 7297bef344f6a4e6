-- uses: silver_shipments, silver_adverse_events, silver_batches, silver_sites, silver_products
-- uses: silver_distribution_centers
-- The 25 checks over the lines that had landed before each of several moments. 'infinity' is the present.
WITH moments AS (
    SELECT unnest([
        '2022-10-01 00:00:00+00', '2023-10-01 00:00:00+00', '2024-10-01 00:00:00+00', '2025-10-01 00:00:00+00',
        '2026-10-01 00:00:00+00', '2026-11-01 00:00:00+00', 'infinity'
    ])::TIMESTAMPTZ AS moment
),
checks (kind, table_name, column_name, parent) AS (
    VALUES
        ('completeness', 'fact_shipment', 'shipment_id', NULL),
        ('completeness', 'fact_shipment', 'batch_id', NULL),
        ('completeness', 'fact_shipment', 'dc_id', NULL),
        ('completeness', 'fact_shipment', 'site_id', NULL),
        ('completeness', 'fact_adverse_event', 'event_id', NULL),
        ('completeness', 'fact_adverse_event', 'batch_id', NULL),
        ('completeness', 'fact_adverse_event', 'site_id', NULL),
        ('completeness', 'fact_adverse_event', 'severity', NULL),
        ('completeness', 'fact_batch_release', 'batch_id', NULL),
        ('completeness', 'fact_batch_release', 'product_id', NULL),
        ('completeness', 'fact_batch_release', 'qc_status', NULL),
        ('uniqueness', 'fact_shipment', 'shipment_id', NULL),
        ('uniqueness', 'fact_adverse_event', 'event_id', NULL),
        ('uniqueness', 'fact_batch_release', 'batch_id', NULL),
        ('uniqueness', 'dim_site', 'site_id', NULL),
        ('uniqueness', 'dim_product', 'product_id', NULL),
        ('uniqueness', 'dim_distribution_center', 'dc_id', NULL),
        ('referential_integrity', 'fact_shipment', 'batch_id', 'fact_batch_release'),
        ('referential_integrity', 'fact_shipment', 'dc_id', 'dim_distribution_center'),
        ('referential_integrity', 'fact_shipment', 'site_id', 'dim_site'),
        ('referential_integrity', 'fact_adverse_event', 'batch_id', 'fact_batch_release'),
        ('referential_integrity', 'fact_adverse_event', 'site_id', 'dim_site'),
        ('freshness', 'bronze_shipments', 'has_data', NULL),
        ('freshness', 'bronze_adverse_events', 'has_data', NULL),
        ('freshness', 'bronze_inventory_snapshots', 'has_data', NULL)
),
cells (table_name, column_name, value, landed) AS (
    SELECT 'fact_shipment', unnest(['shipment_id', 'batch_id', 'dc_id', 'site_id']),
        unnest([shipment_id, batch_id, dc_id, site_id]), _valid_from
    FROM silver_shipments
    UNION ALL
    SELECT 'fact_adverse_event', unnest(['event_id', 'batch_id', 'site_id', 'severity']),
        unnest([event_id, batch_id, site_id, severity]), _valid_from
    FROM silver_adverse_events
    UNION ALL
    SELECT 'fact_batch_release', unnest(['batch_id', 'product_id', 'qc_status']),
        unnest([batch_id, product_id, qc_status]), _valid_from
    FROM silver_batches
    UNION ALL SELECT 'dim_site', 'site_id', site_id, _valid_from FROM silver_sites
    UNION ALL SELECT 'dim_product', 'product_id', product_id, _valid_from FROM silver_products
    UNION ALL SELECT 'dim_distribution_center', 'dc_id', dc_id, _valid_from FROM silver_distribution_centers
    UNION ALL SELECT 'bronze_shipments', 'has_data', NULL, landed_ts FROM shipments
    UNION ALL SELECT 'bronze_adverse_events', 'has_data', NULL, landed_ts FROM adverse_events
    UNION ALL SELECT 'bronze_inventory_snapshots', 'has_data', NULL, landed_ts FROM inventory_snapshots
),
visible AS (SELECT * FROM cells JOIN moments ON landed < moment),
runs AS (SELECT *, unnest((SELECT list(moment) FROM moments)) AS moment FROM checks),
counted AS (
    SELECT r.moment, r.kind, r.table_name, r.column_name, r.parent,
        count(v.landed) AS rows_checked,
        count(v.landed) - count(v.value) AS nulls,
        count(DISTINCT v.value) + least(count(v.landed) - count(v.value), 1) AS distinct_values,
        count(v.landed) - count(p.value) AS orphans,
        max(v.landed) AS latest
    FROM runs r
    LEFT JOIN visible v ON v.moment = r.moment AND v.table_name = r.table_name AND v.column_name = r.column_name
    LEFT JOIN visible p
        ON p.moment = r.moment AND p.table_name = r.parent AND p.column_name = r.column_name AND p.value = v.value
    GROUP BY ALL
)
SELECT moment, table_name, kind || ':' || column_name || coalesce('->' || parent, '') AS check_name, rows_checked,
    CASE kind
        WHEN 'completeness' THEN nulls
        WHEN 'uniqueness' THEN rows_checked - distinct_values
        WHEN 'referential_integrity' THEN orphans
        ELSE (rows_checked = 0)::BIGINT
    END AS violations,
    violations = 0 AS passed,
    CASE kind
        WHEN 'completeness' THEN nulls || ' null rows'
        WHEN 'uniqueness' THEN rows_checked || ' rows, ' || distinct_values || ' distinct ' || column_name
        WHEN 'referential_integrity' THEN orphans || ' orphaned rows'
        ELSE 'max _ingested_ts=' || coalesce(strftime(make_timestamp(epoch_us(latest)), '%Y-%m-%d %H:%M:%S'), 'None')
    END AS detail
FROM counted
