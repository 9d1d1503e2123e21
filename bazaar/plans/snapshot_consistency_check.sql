-- Per version: row counts, edge ends without a node row, and suspect completion flags.
WITH ends AS (
    SELECT DISTINCT batch_id, source AS id FROM snapshot_edges WHERE source IS NOT NULL
    UNION
    SELECT DISTINCT batch_id, target AS id FROM snapshot_edges WHERE target IS NOT NULL
),
missing AS (
    SELECT e.batch_id, count(*) AS n FROM ends e
    WHERE NOT EXISTS (SELECT 1 FROM snapshot_nodes n WHERE n.batch_id = e.batch_id AND n.id = e.id)
    GROUP BY e.batch_id
),
ec AS (SELECT batch_id, count(*) AS n FROM snapshot_edges GROUP BY batch_id),
nc AS (SELECT batch_id, count(*) AS n FROM snapshot_nodes GROUP BY batch_id)
SELECT v.batch_id,
       coalesce(ec.n, 0)::BIGINT AS nb_edges,
       coalesce(nc.n, 0)::BIGINT AS nb_nodes,
       coalesce(missing.n, 0)::BIGINT AS missing_ends,
       coalesce(v.edges_complete AND v.nodes_complete, false) AS flagged_complete,
       coalesce(v.edges_complete AND v.nodes_complete, false) AND coalesce(missing.n, 0) > 0 AS suspect
FROM snapshot_versions v
LEFT JOIN ec ON ec.batch_id = v.batch_id
LEFT JOIN nc ON nc.batch_id = v.batch_id
LEFT JOIN missing ON missing.batch_id = v.batch_id
