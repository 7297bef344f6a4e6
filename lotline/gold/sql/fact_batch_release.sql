-- uses: silver_batches
SELECT batch_id, product_id, manufacture_date, expiry_date, batch_size_units, qc_status,
    qc_status = 'Released' AS is_released, qc_status = 'Rejected' AS is_rejected,
    (qc_release_date - manufacture_date)::INTEGER AS days_to_release
FROM silver_batches
