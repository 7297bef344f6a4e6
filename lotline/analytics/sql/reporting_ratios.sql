-- uses: attributed_events
WITH counts AS (
    SELECT product_id, event_type, count(*) AS a,
        (sum(count(*)) OVER (PARTITION BY product_id))::BIGINT AS p,
        (sum(count(*)) OVER (PARTITION BY event_type))::BIGINT AS t,
        (sum(count(*)) OVER ())::BIGINT AS n
    FROM attributed_events
    WHERE product_id IS NOT NULL AND event_type IS NOT NULL
    GROUP BY product_id, event_type
)
SELECT product_id, event_type, a AS pair_events, p AS product_events, t AS type_events,
    CASE WHEN t > a THEN (a / p) / ((t - a) / (n - p)) END AS prr,
    CASE WHEN t > a THEN prr * exp(-1.96 * sqrt(1 / a - 1 / p + 1 / (t - a) - 1 / (n - p))) END AS prr_lower
FROM counts
