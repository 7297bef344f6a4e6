-- uses: dim_site
SELECT 'admin' AS reader_role, * FROM dim_site
UNION ALL
SELECT 'viewer', * REPLACE ('REDACTED' AS principal_investigator) FROM dim_site
