-- uses: fact_batch_release, dim_product
SELECT CASE grouping(therapeutic_area, product_id) WHEN 0 THEN 'product' WHEN 1 THEN 'area' ELSE 'total' END AS level,
    therapeutic_area, product_id, count(*) AS batches_total, avg(is_released::INTEGER) AS release_rate,
    avg(days_to_release) AS avg_days_to_release
FROM fact_batch_release
LEFT JOIN dim_product USING (product_id)
GROUP BY ROLLUP (therapeutic_area, product_id)
HAVING count(*) > 0
