-- uses: fact_adverse_event, fact_batch_release
WITH RECURSIVE links AS (
    SELECT batch_id, site_id FROM fact_adverse_event SEMI JOIN fact_batch_release USING (batch_id)
    WHERE is_serious AND site_id IS NOT NULL
),
reach (batch_id, origin) AS (
    SELECT batch_id, batch_id FROM links
    UNION
    SELECT onward.batch_id, reach.origin
    FROM reach
    JOIN links here ON here.batch_id = reach.batch_id
    JOIN links onward ON onward.site_id = here.site_id AND onward.batch_id > reach.origin
),
members AS (SELECT batch_id, min(origin) AS cluster_id FROM reach GROUP BY batch_id),
clusters AS (
    SELECT cluster_id, count(DISTINCT batch_id) AS cluster_batches, count(DISTINCT site_id) AS cluster_sites,
        count(*) AS cluster_sae_total
    FROM links JOIN members USING (batch_id)
    GROUP BY cluster_id
)
SELECT batch_id, cluster_id, cluster_batches, cluster_sites, cluster_sae_total
FROM members JOIN clusters USING (cluster_id)
