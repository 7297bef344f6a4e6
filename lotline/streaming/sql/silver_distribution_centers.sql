-- uses: typed_centers
SELECT * EXCLUDE (landed_ts, source_file, line_no), 'WMS' AS _source_system, landed_ts AS _valid_from
FROM typed_centers
QUALIFY row_number() OVER (PARTITION BY dc_id ORDER BY landed_ts, source_file, line_no) = 1
