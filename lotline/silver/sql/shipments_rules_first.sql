-- uses: typed_shipments
SELECT shipment_id, batch_id, dc_id, site_id, ship_date, received_date, quantity_units, carrier,
    temperature_excursion_flag, landed_ts AS _valid_from, NOT is_first AS recovered
FROM typed_shipments
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY landed_ts, source_file, line_no, is_first DESC) = 1
