-- uses: fact_shipment, fact_adverse_event, fact_inventory_snapshot
WITH months AS (
    SELECT unnest(generate_series(DATE '2022-10-01', DATE '2027-12-01', INTERVAL 1 MONTH))::DATE AS calendar_month
),
shipped AS (
    SELECT date_trunc('month', ship_date)::DATE AS calendar_month, count(*) AS shipments,
        count(*) FILTER (transit_days <= 5) AS on_time,
        sum(temperature_excursion_flag::INTEGER) / count(*) AS excursion_rate
    FROM fact_shipment GROUP BY ALL
),
reported AS (
    SELECT date_trunc('month', report_date)::DATE AS calendar_month, count(*) AS events,
        count(*) FILTER (severity = 'SAE') / count(*) AS sae_rate
    FROM fact_adverse_event GROUP BY ALL
),
low AS (
    SELECT date_trunc('month', snapshot_date)::DATE AS calendar_month, count(DISTINCT [dc_id]) AS dcs_below_reorder
    FROM fact_inventory_snapshot
    WHERE is_below_reorder AND snapshot_date IN (
        SELECT max(snapshot_date) FROM fact_inventory_snapshot GROUP BY date_trunc('month', snapshot_date)
    )
    GROUP BY ALL
)
SELECT calendar_month, coalesce(shipments, 0) AS shipments_total, coalesce(on_time, 0) AS on_time_shipments,
    excursion_rate, coalesce(events, 0) AS events_total, sae_rate,
    coalesce(sae_rate - year_before, sae_rate, -year_before) AS sae_rate_yoy_change, dcs_below_reorder
FROM (
    SELECT *, lag(sae_rate, 12) OVER (ORDER BY calendar_month) AS year_before
    FROM months
    LEFT JOIN shipped USING (calendar_month)
    LEFT JOIN reported USING (calendar_month)
    LEFT JOIN low USING (calendar_month)
)
