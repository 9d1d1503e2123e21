-- Counts of the newest complete version, NULL-id nodes and NULL-ended edges left out.
WITH latest AS (
    SELECT max(batch_id) AS b FROM snapshot_versions WHERE edges_complete AND nodes_complete
),
nodes AS (
    SELECT n.* FROM snapshot_nodes n JOIN latest ON n.batch_id = latest.b WHERE n.id IS NOT NULL
),
edges AS (
    SELECT e.* FROM snapshot_edges e JOIN latest ON e.batch_id = latest.b
    WHERE e.source IS NOT NULL AND e.target IS NOT NULL
)
SELECT
    (SELECT b FROM latest)::BIGINT AS batch_id,
    (SELECT count(*) FROM nodes WHERE type = 'user')::BIGINT AS nb_users,
    (SELECT count(*) FROM nodes WHERE type = 'seller')::BIGINT AS nb_sellers,
    (SELECT count(*) FROM nodes WHERE type = 'product')::BIGINT AS nb_products,
    (SELECT count(*) FROM nodes)::BIGINT AS nb_vertices,
    (SELECT count(*) FROM edges)::BIGINT AS nb_edges,
    (SELECT coalesce(sum(weight), 0) FROM edges)::BIGINT AS total_weight
WHERE (SELECT b FROM latest) IS NOT NULL
