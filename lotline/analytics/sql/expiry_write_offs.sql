-- uses: fact_batch_release, fact_shipment
WITH stock AS (
    SELECT product_id, expiry_date, sum(greatest(batch_size_units - coalesce(shipped, 0), 0))::BIGINT AS units_in_stock
    FROM fact_batch_release
    LEFT JOIN (
        SELECT batch_id, sum(quantity_units) AS shipped FROM fact_shipment
        WHERE (ship_date > '2026-12-31') IS NOT TRUE GROUP BY ALL
    ) USING (batch_id)
    WHERE is_released AND manufacture_date <= '2026-12-31' AND expiry_date > '2026-12-31' AND product_id IS NOT NULL
    GROUP BY ALL
    HAVING units_in_stock > 0
),
pace AS (
    SELECT product_id, sum(quantity_units) AS recent FROM fact_shipment JOIN fact_batch_release USING (batch_id)
    WHERE ship_date BETWEEN '2026-10-03' AND '2026-12-31' GROUP BY ALL
),
excesses AS (
    SELECT *, sum(units_in_stock) OVER (PARTITION BY product_id ORDER BY expiry_date)
        - coalesce(recent, 0) * (expiry_date - DATE '2026-12-31') // 90 AS excess
    FROM stock LEFT JOIN pace USING (product_id)
)
SELECT e.product_id, e.expiry_date, e.units_in_stock,
    greatest(e.excess - greatest(max(earlier.excess), 0), 0)::BIGINT AS units_written_off
FROM excesses e
LEFT JOIN excesses earlier ON earlier.product_id = e.product_id AND earlier.expiry_date < e.expiry_date
GROUP BY e.product_id, e.expiry_date, e.units_in_stock, e.excess
