-- uses: attributed_events, dim_date
WITH dated AS (SELECT * FROM attributed_events JOIN dim_date ON date_key = report_date_key),
rates AS (
    SELECT 'product' AS level, product_id, report_month, avg(is_serious::INTEGER) AS sae_rate FROM dated GROUP BY ALL
    UNION ALL
    SELECT 'total', NULL, report_month, avg(is_serious::INTEGER) FROM dated GROUP BY report_month
)
SELECT r.*, p.sae_rate AS prior_year_rate, r.sae_rate - coalesce(p.sae_rate, 0) AS yoy_change
FROM rates r
LEFT JOIN rates p ON p.level = r.level AND p.product_id IS NOT DISTINCT FROM r.product_id
    AND p.report_month = r.report_month - INTERVAL 12 MONTH
