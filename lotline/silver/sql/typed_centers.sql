SELECT
    nullif(dc_id, '') AS dc_id,
    nullif(dc_name, '') AS dc_name,
    nullif(country, '') AS country,
    nullif(region, '') AS region,
    TRY_CAST(regexp_extract(capacity_units, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS capacity_units,
    landed_ts, source_file, line_no
FROM distribution_centers
