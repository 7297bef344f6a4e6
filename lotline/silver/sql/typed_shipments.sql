SELECT *,
    shipment_id IS NOT NULL AND batch_id IS NOT NULL AS valid_ids,
    coalesce(quantity_units > 0, false) AS positive_quantity,
    coalesce(received_date >= ship_date, false) AS received_after_shipped,
    valid_ids AND positive_quantity AS is_valid,
    row_number() OVER (PARTITION BY shipment_id ORDER BY landed_ts, source_file, line_no) = 1 AS is_first
FROM (
    SELECT
        nullif(shipment_id, '') AS shipment_id,
        nullif(batch_id, '') AS batch_id,
        nullif(dc_id, '') AS dc_id,
        nullif(site_id, '') AS site_id,
        TRY_CAST(regexp_extract(ship_date, '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS ship_date,
        TRY_CAST(regexp_extract(received_date, '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS received_date,
        TRY_CAST(regexp_extract(quantity_units, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS quantity_units,
        nullif(carrier, '') AS carrier,
        TRY_CAST(regexp_extract(lower(temperature_excursion_flag), '^ *(true|false) *$', 1) AS BOOLEAN)
            AS temperature_excursion_flag,
        landed_ts, source_file, line_no
    FROM shipments
)
