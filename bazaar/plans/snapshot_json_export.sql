-- Node records of the newest complete version with the historical field names.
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
outs AS (SELECT source AS id, count(*) AS n FROM edges GROUP BY source)
SELECT (SELECT b FROM latest)::BIGINT AS batch_id, nodes.id, nodes.type,
       coalesce(ins.n, 0)::BIGINT AS "inDegree", coalesce(outs.n, 0)::BIGINT AS "outDegree",
       (coalesce(ins.n, 0) + coalesce(outs.n, 0))::BIGINT AS "count"
FROM nodes LEFT JOIN ins ON ins.id = nodes.id LEFT JOIN outs ON outs.id = nodes.id
