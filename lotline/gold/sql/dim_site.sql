-- uses: silver_sites
SELECT * EXCLUDE (_source_system, _valid_from) FROM silver_sites
