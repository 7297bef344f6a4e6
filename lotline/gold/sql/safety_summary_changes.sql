-- uses: gold_safety_signal_summary, silver_adverse_events, silver_batches
WITH earlier AS (
    SELECT product_id, date_trunc('month', report_date)::DATE AS report_month,
        count(*) AS events_total, count(*) FILTER (severity = 'SAE') AS sae_total
    FROM silver_adverse_events e
    LEFT JOIN silver_batches b ON b.batch_id = e.batch_id AND b._valid_from < TIMESTAMPTZ '2026-11-01 00:00:00+00'
    WHERE e._valid_from < TIMESTAMPTZ '2026-11-01 00:00:00+00'
    GROUP BY ALL
)
SELECT s.*,
    CASE
        WHEN e.events_total IS NULL THEN 'new'
        WHEN e.events_total = s.events_total AND e.sae_total = s.sae_total THEN 'unchanged'
        ELSE 'updated'
    END AS change_kind
FROM gold_safety_signal_summary s
LEFT JOIN earlier e
    ON e.product_id IS NOT DISTINCT FROM s.product_id AND e.report_month IS NOT DISTINCT FROM s.report_month
