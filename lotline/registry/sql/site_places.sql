-- uses: dim_site
SELECT site_id, status AS site_status,
    nullif(lower(trim(regexp_replace(site_name, ' +', ' ', 'g'), ' ')), '') AS name,
    nullif(lower(trim(regexp_replace(country, ' +', ' ', 'g'), ' ')), '') AS country
FROM dim_site
WHERE site_id IS NOT NULL
