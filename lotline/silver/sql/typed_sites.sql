SELECT
    nullif(site_id, '') AS site_id,
    nullif(site_name, '') AS site_name,
    nullif(country, '') AS country,
    nullif(region, '') AS region,
    nullif(therapeutic_area, '') AS therapeutic_area,
    nullif(principal_investigator, '') AS principal_investigator,
    TRY_CAST(regexp_extract(activation_date, '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS activation_date,
    nullif(status, '') AS status,
    landed_ts, source_file, line_no
FROM clinical_trial_sites
