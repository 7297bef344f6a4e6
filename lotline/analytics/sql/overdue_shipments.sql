-- uses: typed_shipments, shipment_versions, fact_shipment
SELECT shipment_id, batch_id, dc_id, site_id, carrier, ship_date, quantity_units,
    (DATE '2026-12-31' - ship_date)::INTEGER AS days_out,
    if(shipment_id IN (SELECT shipment_id FROM shipments WHERE trim(received_date, ' ') <> ''),
        'unreadable_receipt', 'no_receipt') AS reason
FROM (
    SELECT * FROM shipment_versions
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY landed_ts DESC, source_file DESC, line_no DESC) = 1
)
SEMI JOIN fact_shipment USING (shipment_id)
ANTI JOIN (SELECT * FROM typed_shipments WHERE received_date IS NOT NULL) USING (shipment_id)
WHERE days_out > 14
