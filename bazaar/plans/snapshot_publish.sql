-- Nodes of the merged current graph with degrees, numbered by the newest archive batch.
WITH latest AS (
    SELECT coalesce(max(batch_id), -1) AS b FROM snapshot_versions WHERE edges_complete AND nodes_complete
),
newer AS (SELECT a.* FROM event_archive a JOIN latest ON a.batch_id > latest.b),
edge_rows AS (
    SELECT e.source AS src, e.target AS dst, e.type FROM snapshot_edges e JOIN latest ON e.batch_id = latest.b
    WHERE e.source IS NOT NULL AND e.target IS NOT NULL
    UNION ALL
    SELECT user_id, product_id, action_type FROM newer WHERE user_id IS NOT NULL AND product_id IS NOT NULL
    UNION ALL
    SELECT seller_id, product_id, 'PROPOSE' FROM newer WHERE seller_id IS NOT NULL AND product_id IS NOT NULL
),
edges AS (SELECT DISTINCT src, dst, type FROM edge_rows),
vertices AS (
    SELECT n.id, n.type FROM snapshot_nodes n JOIN latest ON n.batch_id = latest.b WHERE n.id IS NOT NULL
    UNION
    SELECT user_id, 'user' FROM newer WHERE user_id IS NOT NULL
    UNION
    SELECT seller_id, 'seller' FROM newer WHERE seller_id IS NOT NULL
    UNION
    SELECT product_id, 'product' FROM newer WHERE product_id IS NOT NULL
),
ins AS (SELECT dst AS id, count(*) AS n FROM edges GROUP BY dst),
outs AS (SELECT src AS id, count(*) AS n FROM edges GROUP BY src)
SELECT (SELECT max(batch_id) FROM event_archive)::BIGINT AS batch_id, v.id, v.type,
       coalesce(ins.n, 0)::BIGINT AS in_degree, coalesce(outs.n, 0)::BIGINT AS out_degree,
       (coalesce(ins.n, 0) + coalesce(outs.n, 0))::BIGINT AS degree
FROM vertices v LEFT JOIN ins ON ins.id = v.id LEFT JOIN outs ON outs.id = v.id
