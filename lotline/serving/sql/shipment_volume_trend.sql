-- uses: fact_shipment, dim_date
SELECT date_trunc('month', calendar_date)::DATE AS ship_month, count(shipment_id) AS shipments_total,
    coalesce(sum(quantity_units), 0)::BIGINT AS units_total
FROM dim_date
LEFT JOIN fact_shipment ON date_key = ship_date_key
GROUP BY ALL
UNION ALL
SELECT NULL, count(*), coalesce(sum(quantity_units), 0)::BIGINT
FROM fact_shipment
ANTI JOIN dim_date ON date_key = ship_date_key
