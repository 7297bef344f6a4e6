-- uses: silver_products
SELECT * EXCLUDE (_source_system, _valid_from) FROM silver_products
