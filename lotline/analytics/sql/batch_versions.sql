-- uses: typed_batches
-- The valid lines that repeat no earlier line.
SELECT * FROM typed_batches WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY batch_id, product_id, manufacture_date, expiry_date, batch_size_units, qc_status, qc_release_date
    ORDER BY landed_ts, source_file, line_no
) = 1
