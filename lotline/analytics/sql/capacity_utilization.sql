-- uses: dated_snapshots, dim_distribution_center
WITH carried AS (
    SELECT d.dc_id, d.snapshot_date, s.on_hand_qty, s.snapshot_date = d.snapshot_date AS is_counted
    FROM (SELECT DISTINCT dc_id, snapshot_date FROM dated_snapshots) d
    JOIN dated_snapshots s ON s.dc_id = d.dc_id AND s.snapshot_date <= d.snapshot_date
    QUALIFY s.snapshot_date = max(s.snapshot_date) OVER (PARTITION BY d.dc_id, d.snapshot_date, s.product_id)
)
SELECT dc_id, snapshot_date, sum(on_hand_qty)::BIGINT AS units_on_hand,
    count(*) FILTER (is_counted) AS products_counted, count(*) FILTER (NOT is_counted) AS products_carried,
    CASE WHEN capacity_units > 0 THEN sum(on_hand_qty) / capacity_units END AS utilization
FROM carried
LEFT JOIN dim_distribution_center USING (dc_id)
GROUP BY dc_id, snapshot_date, capacity_units
