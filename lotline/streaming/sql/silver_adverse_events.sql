-- uses: typed_events
SELECT event_id, batch_id, site_id, report_date, severity, event_type, patient_age_band, patient_sex,
    reconciled_flag, 'SAFETY_DB' AS _source_system, landed_ts AS _valid_from
FROM typed_events
WHERE is_first AND is_valid
