-- uses: gold_safety_signal_summary, gold_batch_quality_summary, dim_product
SELECT product_id, report_month, product_name, sae_total, events_total, sae_rate_pct, avg_days_to_release,
    release_rate_pct
FROM (SELECT * FROM gold_safety_signal_summary WHERE report_month >= DATE '2026-09-30')
JOIN dim_product USING (product_id)
LEFT JOIN (SELECT *, mfg_month AS report_month FROM gold_batch_quality_summary) USING (product_id, report_month)
ORDER BY sae_rate_pct DESC, product_id, report_month
