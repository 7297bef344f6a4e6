-- uses: typed_batches
WITH pooled AS (
    SELECT *, 'MES' AS _source_system FROM typed_batches
    UNION ALL BY NAME
    SELECT * REPLACE (nullif(batch_id, '') AS batch_id, nullif(product_id, '') AS product_id), 'ERP' AS _source_system
    FROM erp_batch_master
)
SELECT batch_id, product_id, manufacture_date, expiry_date, batch_size_units, qc_status, qc_release_date,
    _source_system, landed_ts AS _valid_from
FROM pooled
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY landed_ts, _source_system DESC, source_file, line_no) = 1
    AND batch_id IS NOT NULL AND qc_status IN ('Released', 'Quarantined', 'Rejected')
