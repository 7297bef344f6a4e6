-- uses: silver_distribution_centers
SELECT * EXCLUDE (_source_system, _valid_from) FROM silver_distribution_centers
