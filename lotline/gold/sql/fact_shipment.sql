-- uses: silver_shipments
SELECT shipment_id, batch_id, dc_id, site_id, ship_date, received_date,
    strftime(ship_date, '%Y%m%d')::INTEGER AS ship_date_key, quantity_units, carrier, temperature_excursion_flag,
    (received_date - ship_date)::INTEGER AS transit_days
FROM silver_shipments
