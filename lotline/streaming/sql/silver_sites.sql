-- uses: typed_sites
SELECT * EXCLUDE (landed_ts, source_file, line_no), 'CTMS' AS _source_system, landed_ts AS _valid_from
FROM typed_sites
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY landed_ts, source_file, line_no) = 1
