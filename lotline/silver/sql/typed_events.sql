SELECT *,
    event_id IS NOT NULL AS valid_event_id,
    coalesce(severity IN ('Mild', 'Moderate', 'Severe', 'SAE'), false) AS valid_severity,
    valid_event_id AND valid_severity AS is_valid,
    row_number() OVER (PARTITION BY event_id ORDER BY landed_ts, source_file, line_no) = 1 AS is_first
FROM (
    SELECT
        nullif(event_id, '') AS event_id,
        nullif(batch_id, '') AS batch_id,
        nullif(site_id, '') AS site_id,
        TRY_CAST(regexp_extract(report_date, '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS report_date,
        nullif(severity, '') AS severity,
        nullif(event_type, '') AS event_type,
        nullif(patient_age_band, '') AS patient_age_band,
        nullif(patient_sex, '') AS patient_sex,
        TRY_CAST(regexp_extract(lower(reconciled_flag), '^ *(true|false) *$', 1) AS BOOLEAN) AS reconciled_flag,
        landed_ts, source_file, line_no
    FROM adverse_events
)
