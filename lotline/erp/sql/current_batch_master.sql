SELECT * EXCLUDE (landed_ts, source_file, line_no),
    min(landed_ts) OVER (PARTITION BY batch_id) AS first_landed_ts, landed_ts AS last_landed_ts
FROM erp_batch_master
WHERE batch_id <> ''
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY landed_ts DESC, source_file DESC, line_no DESC) = 1
