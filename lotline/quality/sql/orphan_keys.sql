-- uses: fact_shipment, fact_adverse_event, fact_batch_release, dim_site, dim_distribution_center
WITH orphans (table_name, column_name, key_value) AS (
    SELECT 'fact_shipment', 'batch_id', batch_id FROM fact_shipment ANTI JOIN fact_batch_release USING (batch_id)
    UNION ALL
    SELECT 'fact_shipment', 'site_id', site_id FROM fact_shipment ANTI JOIN dim_site USING (site_id)
    UNION ALL
    SELECT 'fact_shipment', 'dc_id', dc_id FROM fact_shipment ANTI JOIN dim_distribution_center USING (dc_id)
    UNION ALL
    SELECT 'fact_adverse_event', 'batch_id', batch_id
    FROM fact_adverse_event ANTI JOIN fact_batch_release USING (batch_id)
    UNION ALL
    SELECT 'fact_adverse_event', 'site_id', site_id FROM fact_adverse_event ANTI JOIN dim_site USING (site_id)
)
SELECT *,
    CASE
        WHEN key_value IS NULL THEN 'null_key'
        WHEN column_name = 'batch_id' AND key_value IN (SELECT batch_id FROM drug_batches) THEN 'dropped_by_rule'
        ELSE 'never_landed'
    END AS cause
FROM (SELECT *, count(*) AS orphan_rows FROM orphans GROUP BY ALL)
