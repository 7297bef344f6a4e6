-- uses: fact_batch_release, dim_product, gold_batch_quality_summary
SELECT batch_id, b.product_id, product_name, manufacture_date, expiry_date, batch_size_units,
    batches_total AS month_batches, release_rate_pct AS month_release_rate_pct,
    avg_days_to_release AS month_avg_days_to_release
FROM fact_batch_release b
LEFT JOIN dim_product p ON p.product_id = b.product_id
JOIN gold_batch_quality_summary m ON m.product_id IS NOT DISTINCT FROM b.product_id
    AND m.mfg_month IS NOT DISTINCT FROM date_trunc('month', manufacture_date)::DATE
WHERE is_rejected
