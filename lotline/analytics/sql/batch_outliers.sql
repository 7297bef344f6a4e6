-- uses: fact_batch_release, fact_shipment, fact_adverse_event
WITH batches AS (
    SELECT batch_id, product_id, units_received, coalesce(events, 0) AS events_total, coalesce(serious, 0) AS sae_total,
        sum(events_total) OVER peers AS peer_events, sum(units_received) OVER peers AS peer_units
    FROM fact_batch_release
    JOIN (
        SELECT batch_id, sum(quantity_units)::BIGINT AS units_received
        FROM fact_shipment WHERE received_date IS NOT NULL GROUP BY ALL
    ) USING (batch_id)
    LEFT JOIN (
        SELECT batch_id, count(*) AS events, count(*) FILTER (severity = 'SAE') AS serious
        FROM fact_adverse_event GROUP BY ALL
    ) USING (batch_id)
    WHERE product_id IS NOT NULL
    WINDOW peers AS (
        PARTITION BY product_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT * EXCLUDE (peer_events, peer_units), 100000 * events_total / units_received AS events_per_100k_units,
    units_received * peer_events / peer_units AS expected_events,
    events_total / nullif(expected_events, 0) AS rate_ratio,
    if(rate_ratio > 0, rate_ratio * exp(-1.96 * sqrt(1 / events_total + 1 / peer_events)), NULL) AS rate_ratio_lower
FROM batches
