-- uses: attributed_events
SELECT reader_role, product_id, event_type, count(*) AS events_total,
    count(*) / sum(count(*)) OVER (PARTITION BY reader_role, product_id) AS share_of_product
FROM (
    SELECT 'admin' AS reader_role, * FROM attributed_events
    UNION ALL
    SELECT 'viewer', * FROM attributed_events WHERE NOT is_serious
)
GROUP BY reader_role, product_id, event_type
