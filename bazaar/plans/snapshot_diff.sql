-- Edge weight changes between the two newest complete versions.
WITH complete AS (
    SELECT batch_id, row_number() OVER (ORDER BY batch_id DESC) AS r
    FROM snapshot_versions WHERE edges_complete AND nodes_complete
),
l AS (SELECT batch_id FROM complete WHERE r = 1),
p AS (SELECT batch_id FROM complete WHERE r = 2),
rows AS (
    SELECT source, target, type,
           CASE WHEN batch_id = (SELECT batch_id FROM p) THEN weight END AS old_w,
           CASE WHEN batch_id = (SELECT batch_id FROM l) THEN weight END AS new_w
    FROM snapshot_edges
    WHERE batch_id IN ((SELECT batch_id FROM l), (SELECT batch_id FROM p))
      AND source IS NOT NULL AND target IS NOT NULL
      AND (SELECT batch_id FROM p) IS NOT NULL
),
keyed AS (
    SELECT source, target, type, sum(old_w)::BIGINT AS old_weight, sum(new_w)::BIGINT AS new_weight
    FROM rows GROUP BY source, target, type
)
SELECT source, target, type, old_weight, new_weight,
       CASE WHEN old_weight IS NULL THEN 'added'
            WHEN new_weight IS NULL THEN 'removed'
            WHEN new_weight > old_weight THEN 'grown'
            ELSE 'shrunk' END AS change
FROM keyed
WHERE old_weight IS DISTINCT FROM new_weight
