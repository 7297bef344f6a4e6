-- uses: gold_safety_signal_summary, dim_product
SELECT product_id, report_month, product_name, events_total, sae_total, sae_rate_pct,
    (
        SELECT sum(t.sae_total) / sum(t.events_total) FROM gold_safety_signal_summary t
        WHERE t.product_id = m.product_id AND date_diff('month', t.report_month, m.report_month) BETWEEN 0 AND 2
    ) AS sae_rate_3m
FROM gold_safety_signal_summary m
JOIN dim_product USING (product_id)
WHERE report_month IS NOT NULL
