-- uses: dim_site, fact_adverse_event
SELECT 'mask' AS policy, 'dim_site' AS table_name, 'principal_investigator' AS column_name, NULL::VARCHAR AS tag,
    count(*) AS rows_affected
FROM dim_site WHERE principal_investigator IS DISTINCT FROM 'REDACTED'
UNION ALL SELECT 'row_filter', 'fact_adverse_event', 'severity', NULL, count(*) FROM fact_adverse_event WHERE is_serious
UNION ALL SELECT 'tag', 'dim_site', 'principal_investigator', 'sensitivity=confidential', 0
UNION ALL SELECT 'tag', 'fact_adverse_event', 'severity', 'sensitivity=safety_signal', 0
UNION ALL SELECT 'tag', 'fact_adverse_event', 'patient_age_band', 'sensitivity=deidentified_phi_adjacent', 0
UNION ALL SELECT 'tag', 'fact_batch_release', 'qc_status', 'domain=gxp_quality', 0
