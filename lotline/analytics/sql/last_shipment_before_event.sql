-- uses: fact_adverse_event, fact_shipment
SELECT event_id, severity, shipment_id, temperature_excursion_flag,
    (report_date - received_date)::INTEGER AS days_since_receipt
FROM fact_adverse_event e
LEFT JOIN fact_shipment s ON s.batch_id = e.batch_id AND s.site_id = e.site_id AND received_date <= report_date
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_date DESC, shipment_id) = 1
