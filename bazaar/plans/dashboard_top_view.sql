-- The 80 most connected node rows of the newest complete version, placed within their type.
WITH latest AS (
    SELECT max(batch_id) AS b FROM snapshot_versions WHERE edges_complete AND nodes_complete
),
nodes AS (
    SELECT n.id, n.type FROM snapshot_nodes n JOIN latest ON n.batch_id = latest.b WHERE n.id IS NOT NULL
),
edges AS (
    SELECT e.source, e.target FROM snapshot_edges e JOIN latest ON e.batch_id = latest.b
    WHERE e.source IS NOT NULL AND e.target IS NOT NULL
),
ins AS (SELECT target AS id, count(*) AS n FROM edges GROUP BY target),
outs AS (SELECT source AS id, count(*) AS n FROM edges GROUP BY source),
deg AS (
    SELECT nodes.id, nodes.type, coalesce(ins.n, 0) AS in_degree, coalesce(outs.n, 0) AS out_degree,
           coalesce(ins.n, 0) + coalesce(outs.n, 0) AS degree
    FROM nodes LEFT JOIN ins ON ins.id = nodes.id LEFT JOIN outs ON outs.id = nodes.id
),
top AS (
    SELECT *, row_number() OVER (ORDER BY degree DESC, id, type) AS rank FROM deg
    QUALIFY rank <= 80
)
SELECT (SELECT b FROM latest)::BIGINT AS batch_id, rank::INTEGER AS rank, id, type,
       in_degree::BIGINT AS in_degree, out_degree::BIGINT AS out_degree, degree::BIGINT AS degree,
       row_number() OVER (PARTITION BY type ORDER BY degree DESC, id, type)::INTEGER AS type_rank,
       count(*) OVER (PARTITION BY type)::BIGINT AS type_size
FROM top
