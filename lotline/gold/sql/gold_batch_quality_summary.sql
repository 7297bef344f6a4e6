-- uses: fact_batch_release
SELECT *, floor((1000 * batches_released + batches_total / 2) / batches_total) / 10 AS release_rate_pct
FROM (
    SELECT product_id, date_trunc('month', manufacture_date)::DATE AS mfg_month, count(*) AS batches_total,
        count(*) FILTER (is_released) AS batches_released, count(*) FILTER (is_rejected) AS batches_rejected,
        avg(days_to_release) AS avg_days_to_release
    FROM fact_batch_release
    GROUP BY ALL
)
