-- uses: typed_products
SELECT * EXCLUDE (landed_ts, source_file, line_no), 'ERP' AS _source_system, landed_ts AS _valid_from
FROM typed_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY landed_ts, source_file, line_no) = 1
