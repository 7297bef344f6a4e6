-- uses: typed_shipments
-- The valid lines that repeat no earlier line.
SELECT * FROM typed_shipments WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY shipment_id, batch_id, dc_id, site_id, ship_date, received_date, quantity_units, carrier,
        temperature_excursion_flag
    ORDER BY landed_ts, source_file, line_no
) = 1
