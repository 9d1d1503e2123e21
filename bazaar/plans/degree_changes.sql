-- Degree of every vertex in the two newest complete versions, where it changed.
WITH complete AS (
    SELECT batch_id, row_number() OVER (ORDER BY batch_id DESC) AS r
    FROM snapshot_versions WHERE edges_complete AND nodes_complete
),
versions AS (SELECT batch_id, r FROM complete WHERE r <= 2 AND (SELECT count(*) FROM complete) >= 2),
edges AS (
    SELECT e.batch_id, e.source, e.target FROM snapshot_edges e JOIN versions v ON v.batch_id = e.batch_id
    WHERE e.source IS NOT NULL AND e.target IS NOT NULL
),
ends AS (
    SELECT batch_id, source AS id FROM edges UNION ALL SELECT batch_id, target FROM edges
),
per_id AS (SELECT batch_id, id, count(*) AS degree FROM ends GROUP BY batch_id, id),
nodes AS (
    SELECT DISTINCT n.batch_id, v.r, n.id, n.type FROM snapshot_nodes n JOIN versions v ON v.batch_id = n.batch_id
    WHERE n.id IS NOT NULL
),
degrees AS (
    SELECT nodes.r, nodes.id, nodes.type, coalesce(per_id.degree, 0) AS degree
    FROM nodes LEFT JOIN per_id ON per_id.batch_id = nodes.batch_id AND per_id.id = nodes.id
),
keyed AS (
    SELECT id, type,
           sum(CASE WHEN r = 2 THEN degree ELSE 0 END)::BIGINT AS old_degree,
           sum(CASE WHEN r = 1 THEN degree ELSE 0 END)::BIGINT AS new_degree
    FROM degrees GROUP BY id, type
)
SELECT id, type, old_degree, new_degree, new_degree - old_degree AS change
FROM keyed WHERE new_degree <> old_degree
