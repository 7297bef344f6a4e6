WITH split AS (
    SELECT [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM erp_legacy_lines
    WHERE ends_with(source_file, '.csv') AND line_no > 1 AND NOT regexp_matches(line_text, '[\r\n]')
        AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}')
),
texts AS (
    SELECT fields[1] AS batch_id, fields[2] AS product_id, fields[3] AS made, fields[4] AS expires,
        fields[5] AS units, fields[6] AS qc_status, fields[7] AS released
    FROM split
)
SELECT batch_id, product_id,
    TRY_CAST(regexp_extract(made, '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS manufacture_date,
    TRY_CAST(regexp_extract(expires, '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS expiry_date,
    TRY_CAST(regexp_extract(units, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS batch_size_units,
    qc_status,
    TRY_CAST(regexp_extract(released, '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS qc_release_date
FROM texts
WHERE greatest(length(batch_id), length(product_id), length(qc_status), 0) <= 20
    AND (made IS NULL OR manufacture_date IS NOT NULL)
    AND (expires IS NULL OR expiry_date IS NOT NULL)
    AND (units IS NULL OR batch_size_units IS NOT NULL)
    AND (released IS NULL OR qc_release_date IS NOT NULL)
