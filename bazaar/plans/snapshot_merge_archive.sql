-- Newest complete version's edges plus the edge rows of newer archive batches, weights summed.
WITH latest AS (
    SELECT coalesce(max(batch_id), -1) AS b FROM snapshot_versions WHERE edges_complete AND nodes_complete
),
base AS (
    SELECT e.source AS src, e.target AS dst, e.type, e.weight
    FROM snapshot_edges e JOIN latest ON e.batch_id = latest.b
    WHERE e.source IS NOT NULL AND e.target IS NOT NULL
),
newer AS (SELECT a.* FROM event_archive a JOIN latest ON a.batch_id > latest.b),
added AS (
    SELECT user_id AS src, product_id AS dst, action_type AS type, 1 AS weight FROM newer
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
    UNION ALL
    SELECT seller_id, product_id, 'PROPOSE', 1 FROM newer WHERE seller_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT src, dst, type, sum(weight)::BIGINT AS weight
FROM (SELECT * FROM base UNION ALL SELECT * FROM added)
GROUP BY src, dst, type
