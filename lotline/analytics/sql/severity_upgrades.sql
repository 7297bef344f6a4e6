-- uses: event_versions, fact_adverse_event
SELECT event_id, e.batch_id, e.site_id, e.report_date, e.severity AS stored_severity,
    latest.landed_ts AS follow_up_ts, latest.source_file AS follow_up_file
FROM fact_adverse_event e
JOIN (
    SELECT * FROM event_versions
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_ts DESC, source_file DESC, line_no DESC) = 1
) latest USING (event_id)
WHERE e.severity <> 'SAE' AND latest.severity = 'SAE'
