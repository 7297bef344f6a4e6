SELECT
    nullif(product_id, '') AS product_id,
    nullif(product_name, '') AS product_name,
    nullif(ndc_code, '') AS ndc_code,
    nullif(dosage_form, '') AS dosage_form,
    TRY_CAST(regexp_extract(strength_mg, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS strength_mg,
    nullif(therapeutic_area, '') AS therapeutic_area,
    TRY_CAST(regexp_extract(lower(is_active), '^ *(true|false) *$', 1) AS BOOLEAN) AS is_active,
    landed_ts, source_file, line_no
FROM drug_products
