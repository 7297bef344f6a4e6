-- uses: gold_supply_chain_kpis, fact_shipment
SELECT k.*, t.on_time_shipments
FROM gold_supply_chain_kpis k
JOIN (
    SELECT dc_id, date_trunc('month', ship_date)::DATE AS ship_month,
        count(*) FILTER (transit_days <= 5) AS on_time_shipments
    FROM fact_shipment
    GROUP BY ALL
) t ON k.dc_id IS NOT DISTINCT FROM t.dc_id AND k.ship_month IS NOT DISTINCT FROM t.ship_month
