-- uses: attributed_events
SELECT *, floor((10000 * sae_total + events_total / 2) / events_total) / 100 AS sae_rate_pct
FROM (
    SELECT product_id, report_month, count(*) AS events_total, count(*) FILTER (is_serious) AS sae_total
    FROM attributed_events
    GROUP BY ALL
)
