SELECT *,
    batch_id IS NOT NULL AS valid_batch_id,
    coalesce(qc_status IN ('Released', 'Quarantined', 'Rejected'), false) AS valid_qc_status,
    coalesce(expiry_date > manufacture_date, false) AS expiry_after_manufacture,
    valid_batch_id AND valid_qc_status AS is_valid,
    row_number() OVER (PARTITION BY batch_id ORDER BY landed_ts, source_file, line_no) = 1 AS is_first
FROM (
    SELECT
        nullif(batch_id, '') AS batch_id,
        nullif(product_id, '') AS product_id,
        TRY_CAST(regexp_extract(manufacture_date, '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS manufacture_date,
        TRY_CAST(regexp_extract(expiry_date, '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS expiry_date,
        TRY_CAST(regexp_extract(batch_size_units, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS batch_size_units,
        nullif(qc_status, '') AS qc_status,
        TRY_CAST(regexp_extract(qc_release_date, '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS qc_release_date,
        landed_ts, source_file, line_no
    FROM drug_batches
)
