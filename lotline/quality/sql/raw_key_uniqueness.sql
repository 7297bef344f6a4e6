-- uses: raw_keys, feed_names
SELECT *, null_key_rows = 0 AS is_complete, row_count = distinct_keys AS is_unique
FROM (
    SELECT entity, coalesce(sum(lines), 0)::BIGINT AS row_count,
        coalesce(sum(lines) FILTER (list_count(key) < len(key)), 0)::BIGINT AS null_key_rows,
        count(lines) AS distinct_keys, count(*) FILTER (lines > 1) AS repeated_keys
    FROM feed_names
    LEFT JOIN (SELECT entity, key, count(*) AS lines FROM raw_keys GROUP BY ALL) USING (entity)
    GROUP BY entity
)
