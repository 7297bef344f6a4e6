-- uses: fact_adverse_event, fact_shipment
SELECT event_id, shipment_id, batch_id, site_id, severity, (report_date - received_date)::INTEGER AS days_since_receipt
FROM fact_adverse_event
JOIN fact_shipment USING (batch_id, site_id)
WHERE temperature_excursion_flag AND report_date - received_date BETWEEN 0 AND 60
