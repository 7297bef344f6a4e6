-- uses: raw_keys, feed_names
SELECT *, recent_lines > 0 AS passed
FROM (
    SELECT entity, max(landed_ts) AS latest_landed_ts,
        count(*) FILTER (landed_ts >= TIMESTAMPTZ '2027-01-02 00:00:00+00') AS recent_lines
    FROM feed_names
    LEFT JOIN raw_keys USING (entity)
    GROUP BY entity
)
