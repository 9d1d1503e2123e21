-- Edges of the newest complete version whose two ends are among its 80 most connected ids.
WITH latest AS (
    SELECT max(batch_id) AS b FROM snapshot_versions WHERE edges_complete AND nodes_complete
),
nodes AS (
    SELECT n.id, n.type FROM snapshot_nodes n JOIN latest ON n.batch_id = latest.b WHERE n.id IS NOT NULL
),
edges AS (
    SELECT e.* FROM snapshot_edges e JOIN latest ON e.batch_id = latest.b
    WHERE e.source IS NOT NULL AND e.target IS NOT NULL
),
ins AS (SELECT target AS id, count(*) AS n FROM edges GROUP BY target),
outs AS (SELECT source AS id, count(*) AS n FROM edges GROUP BY source),
deg AS (
    SELECT nodes.id, nodes.type, coalesce(ins.n, 0) + coalesce(outs.n, 0) AS degree
    FROM nodes LEFT JOIN ins ON ins.id = nodes.id LEFT JOIN outs ON outs.id = nodes.id
),
top AS (
    SELECT id, degree FROM deg QUALIFY row_number() OVER (ORDER BY degree DESC, id, type) <= 80
),
top_ids AS (SELECT id, max(degree) AS degree FROM top GROUP BY id)
SELECT e.batch_id, e.source, e.target, e.type, e.weight,
       s.degree::BIGINT AS source_degree, t.degree::BIGINT AS target_degree
FROM edges e JOIN top_ids s ON s.id = e.source JOIN top_ids t ON t.id = e.target
