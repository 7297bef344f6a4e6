-- uses: typed_events
-- The valid lines that repeat no earlier line.
SELECT * FROM typed_events WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY event_id, batch_id, site_id, report_date, severity, event_type, patient_age_band, patient_sex,
        reconciled_flag
    ORDER BY landed_ts, source_file, line_no
) = 1
