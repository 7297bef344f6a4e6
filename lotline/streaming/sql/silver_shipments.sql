-- uses: typed_shipments
SELECT shipment_id, batch_id, dc_id, site_id, ship_date, received_date, quantity_units, carrier,
    temperature_excursion_flag, 'WMS' AS _source_system, landed_ts AS _valid_from
FROM typed_shipments
WHERE is_first AND is_valid
