-- uses: current_batch_master, silver_batches
WITH compared AS (
    SELECT e.batch_id AS erp_id, m.batch_id AS mes_id,
        concat_ws(
            ',',
            CASE WHEN nullif(e.product_id, '') IS DISTINCT FROM m.product_id THEN 'product_id' END,
            CASE WHEN e.manufacture_date IS DISTINCT FROM m.manufacture_date THEN 'manufacture_date' END,
            CASE WHEN e.expiry_date IS DISTINCT FROM m.expiry_date THEN 'expiry_date' END,
            CASE WHEN e.batch_size_units IS DISTINCT FROM m.batch_size_units THEN 'batch_size_units' END,
            CASE WHEN nullif(e.qc_status, '') IS DISTINCT FROM m.qc_status THEN 'qc_status' END,
            CASE WHEN e.qc_release_date IS DISTINCT FROM m.qc_release_date THEN 'qc_release_date' END
        ) AS differences
    FROM current_batch_master e
    FULL JOIN silver_batches m ON e.batch_id = m.batch_id
)
SELECT coalesce(erp_id, mes_id) AS batch_id,
    CASE
        WHEN mes_id IS NULL THEN 'erp_only'
        WHEN erp_id IS NULL THEN 'mes_only'
        WHEN differences = '' THEN 'match'
        ELSE 'mismatch'
    END AS outcome,
    CASE WHEN outcome = 'mismatch' THEN differences END AS differing_columns
FROM compared
