-- uses: fact_adverse_event, fact_batch_release
SELECT e.*, b.product_id, date_trunc('month', report_date)::DATE AS report_month
FROM fact_adverse_event e
LEFT JOIN fact_batch_release b USING (batch_id)
