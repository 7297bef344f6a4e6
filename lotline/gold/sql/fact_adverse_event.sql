-- uses: silver_adverse_events
SELECT event_id, batch_id, site_id, report_date, strftime(report_date, '%Y%m%d')::INTEGER AS report_date_key,
    severity, event_type, patient_age_band, patient_sex, reconciled_flag, severity = 'SAE' AS is_serious
FROM silver_adverse_events
