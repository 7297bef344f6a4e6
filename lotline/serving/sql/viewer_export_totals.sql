-- uses: gold_table_totals, fact_adverse_event
SELECT table_name, row_count - hidden AS row_count, hidden AS rows_withheld,
    if(table_name = 'dim_site', row_count, 0) AS masked_values
FROM (
    SELECT *,
        if(table_name = 'fact_adverse_event', (SELECT count(*) FROM fact_adverse_event WHERE is_serious), 0) AS hidden
    FROM gold_table_totals
)
