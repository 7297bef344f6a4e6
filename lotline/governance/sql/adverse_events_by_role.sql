-- uses: fact_adverse_event
SELECT 'admin' AS reader_role, * FROM fact_adverse_event
UNION ALL
SELECT 'viewer', * FROM fact_adverse_event WHERE NOT is_serious
