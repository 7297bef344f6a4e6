-- uses: attributed_events, typed_events, typed_batches
SELECT product_id, report_month, source_system, source_file, landed_ts,
    count(*) AS events_total, count(*) FILTER (is_serious) AS sae_total
FROM (
    SELECT e.product_id, report_month, is_serious, 'SAFETY_DB' AS source_system, source_file, landed_ts
    FROM attributed_events e JOIN typed_events USING (event_id) WHERE is_first
    UNION ALL
    SELECT e.product_id, report_month, is_serious, 'MES', source_file, landed_ts
    FROM attributed_events e JOIN typed_batches USING (batch_id) WHERE is_first AND is_valid
)
GROUP BY ALL
