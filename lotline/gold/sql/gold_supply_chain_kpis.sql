-- uses: fact_shipment
SELECT *, floor((10000 * excursions_total + shipments_total / 2) / shipments_total) / 100 AS excursion_rate_pct
FROM (
    SELECT dc_id, date_trunc('month', ship_date)::DATE AS ship_month, count(*) AS shipments_total,
        avg(transit_days) AS avg_transit_days, sum(temperature_excursion_flag::INTEGER)::BIGINT AS excursions_total
    FROM fact_shipment
    GROUP BY ALL
)
