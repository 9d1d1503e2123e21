-- Degrees of the graph as it stood after archive batch 15000.
WITH v AS (
    SELECT coalesce(max(batch_id), -1) AS b FROM snapshot_versions
    WHERE edges_complete AND nodes_complete AND batch_id <= 15000
),
newer AS (SELECT a.* FROM event_archive a JOIN v ON a.batch_id > v.b WHERE a.batch_id <= 15000),
edges AS (
    SELECT DISTINCT src, dst, type FROM (
        SELECT e.source AS src, e.target AS dst, e.type FROM snapshot_edges e JOIN v ON e.batch_id = v.b
        WHERE e.source IS NOT NULL AND e.target IS NOT NULL
        UNION ALL
        SELECT user_id, product_id, action_type FROM newer WHERE user_id IS NOT NULL AND product_id IS NOT NULL
        UNION ALL
        SELECT seller_id, product_id, 'PROPOSE' FROM newer WHERE seller_id IS NOT NULL AND product_id IS NOT NULL
    )
),
vertices AS (
    SELECT n.id, n.type FROM snapshot_nodes n JOIN v ON n.batch_id = v.b WHERE n.id IS NOT NULL
    UNION
    SELECT user_id, 'user' FROM newer WHERE user_id IS NOT NULL
    UNION
    SELECT seller_id, 'seller' FROM newer WHERE seller_id IS NOT NULL
    UNION
    SELECT product_id, 'product' FROM newer WHERE product_id IS NOT NULL
),
ins AS (SELECT dst AS id, count(*) AS n FROM edges GROUP BY dst),
outs AS (SELECT src AS id, count(*) AS n FROM edges GROUP BY src)
SELECT vertices.id, vertices.type,
       coalesce(ins.n, 0)::BIGINT AS in_degree, coalesce(outs.n, 0)::BIGINT AS out_degree,
       (coalesce(ins.n, 0) + coalesce(outs.n, 0))::BIGINT AS degree
FROM vertices LEFT JOIN ins ON ins.id = vertices.id LEFT JOIN outs ON outs.id = vertices.id
