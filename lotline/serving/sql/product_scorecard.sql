-- uses: dim_product, fact_batch_release, fact_shipment, attributed_events
WITH made AS (
    SELECT product_id, count(*) AS n, count(*) FILTER (is_released) AS hits FROM fact_batch_release GROUP BY ALL
),
shipped AS (
    SELECT product_id, count(*) AS n, count(*) FILTER (temperature_excursion_flag) AS hits
    FROM fact_shipment JOIN fact_batch_release USING (batch_id)
    GROUP BY ALL
),
reported AS (SELECT product_id, count(*) AS n, count(*) FILTER (is_serious) AS hits FROM attributed_events GROUP BY ALL)
SELECT product_id,
    coalesce(m.n, 0) AS batches_total, coalesce(s.n, 0) AS shipments_total, coalesce(r.n, 0) AS events_total,
    coalesce(floor((1000 * m.hits + m.n / 2) / m.n) / 10, 0) AS release_rate_pct,
    coalesce(floor((10000 * s.hits + s.n / 2) / s.n) / 100, 0) AS excursion_rate_pct,
    coalesce(floor((10000 * r.hits + r.n / 2) / r.n) / 100, 0) AS sae_rate_pct
FROM dim_product
LEFT JOIN made m USING (product_id)
LEFT JOIN shipped s USING (product_id)
LEFT JOIN reported r USING (product_id)
WHERE product_id IS NOT NULL
