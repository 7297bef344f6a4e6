-- uses: typed_batches
SELECT batch_id, product_id, manufacture_date, expiry_date, batch_size_units, qc_status, qc_release_date,
    'MES' AS _source_system, landed_ts AS _valid_from
FROM typed_batches
WHERE is_first AND is_valid
