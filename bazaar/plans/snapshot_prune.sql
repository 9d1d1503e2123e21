-- Keep the two newest complete versions and every version newer than the newest complete one.
WITH v AS (
    SELECT batch_id, coalesce(edges_complete AND nodes_complete, false) AS complete FROM snapshot_versions
),
newest AS (SELECT max(batch_id) AS b FROM v WHERE complete),
ranked AS (
    SELECT v.*, row_number() OVER (PARTITION BY complete ORDER BY batch_id DESC) AS r FROM v
)
SELECT batch_id, complete,
       (complete AND r <= 2) OR (SELECT b FROM newest) IS NULL OR batch_id > (SELECT b FROM newest) AS kept
FROM ranked
