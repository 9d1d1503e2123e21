-- Edge rows of the newest version whose edges and nodes are both complete.
WITH latest AS (
    SELECT max(batch_id) AS b FROM snapshot_versions WHERE edges_complete AND nodes_complete
)
SELECT e.batch_id, e.source, e.target, e.type, e.weight
FROM snapshot_edges e JOIN latest ON e.batch_id = latest.b
