-- uses: batch_versions, fact_batch_release, fact_shipment
SELECT batch_id, b.product_id, latest.qc_status AS latest_status, withdrawn_date,
    coalesce(sum(quantity_units), 0)::BIGINT AS units_shipped,
    coalesce(sum(quantity_units) FILTER (ship_date > withdrawn_date), 0)::BIGINT AS units_shipped_since
FROM fact_batch_release b
JOIN (
    SELECT *, timezone('UTC', landed_ts)::DATE AS withdrawn_date FROM batch_versions
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY landed_ts DESC, source_file DESC, line_no DESC) = 1
) latest USING (batch_id)
LEFT JOIN fact_shipment USING (batch_id)
WHERE b.qc_status = 'Released' AND latest.qc_status <> 'Released'
GROUP BY ALL
