-- uses: silver_adverse_events, fact_batch_release
SELECT product_id, window_start, count(*) AS events_total, count(*) FILTER (severity = 'SAE') AS sae_total,
    count(*) FILTER (severity = 'SAE') >= 3 AS is_alert
FROM (
    SELECT product_id, severity, report_date - unnest(range(28))::INTEGER AS window_start
    FROM silver_adverse_events
    JOIN fact_batch_release USING (batch_id)
    WHERE product_id IS NOT NULL AND make_timestamp(epoch_us(_valid_from))::DATE - report_date <= 30
)
WHERE isodow(window_start) = 1
GROUP BY product_id, window_start
