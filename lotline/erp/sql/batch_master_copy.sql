SELECT nullif(batch_id, '') AS batch_id, nullif(product_id, '') AS product_id, manufacture_date, expiry_date,
    batch_size_units, nullif(qc_status, '') AS qc_status, qc_release_date
FROM erp_batch_master
