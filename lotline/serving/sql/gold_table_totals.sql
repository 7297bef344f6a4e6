-- uses: dim_date, dim_site, dim_product, dim_distribution_center, fact_batch_release, fact_shipment
-- uses: fact_adverse_event, fact_inventory_snapshot, gold_batch_quality_summary, gold_supply_chain_kpis
-- uses: gold_safety_signal_summary
WITH counted (table_name, row_count, filled) AS (
    SELECT 'dim_date', max(n), list(filled)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM dim_date) UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
    UNION ALL SELECT 'dim_site', max(n), list(filled)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM dim_site) UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
    UNION ALL SELECT 'dim_product', max(n), list(filled)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM dim_product) UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
    UNION ALL SELECT 'dim_distribution_center', max(n), list(filled)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM dim_distribution_center)
    UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
    UNION ALL SELECT 'fact_batch_release', max(n), list(filled)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM fact_batch_release) UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
    UNION ALL SELECT 'fact_shipment', max(n), list(filled)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM fact_shipment) UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
    UNION ALL SELECT 'fact_adverse_event', max(n), list(filled)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM fact_adverse_event) UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
    UNION ALL SELECT 'fact_inventory_snapshot', max(n), list(filled)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM fact_inventory_snapshot)
    UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
    UNION ALL SELECT 'gold_batch_quality_summary', max(n), list(filled)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM gold_batch_quality_summary)
    UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
    UNION ALL SELECT 'gold_supply_chain_kpis', max(n), list(filled)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM gold_supply_chain_kpis)
    UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
    UNION ALL SELECT 'gold_safety_signal_summary', max(n), list(filled)
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM gold_safety_signal_summary)
    UNPIVOT (filled FOR name IN (* EXCLUDE (n)))
)
SELECT table_name, row_count, len(filled)::INTEGER AS column_count,
    (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM counted
