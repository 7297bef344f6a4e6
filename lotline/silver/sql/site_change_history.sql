-- uses: typed_sites
WITH changes AS (
    SELECT *,
        json_array(site_name, country, region, therapeutic_area, principal_investigator, activation_date,
            status)::VARCHAR AS content
    FROM typed_sites
    WHERE site_id IS NOT NULL
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY site_id ORDER BY landed_ts, source_file, line_no)
)
SELECT * EXCLUDE (content, landed_ts, source_file, line_no),
    (row_number() OVER arrival)::INTEGER AS version_no,
    landed_ts AS _valid_from,
    lead(landed_ts) OVER arrival AS _valid_to
FROM changes
WINDOW arrival AS (PARTITION BY site_id ORDER BY landed_ts, source_file, line_no)
