-- Per archived batch: rows, edges first seen there, and the cumulative graph size.
WITH edge_rows AS (
    SELECT batch_id, user_id AS src, product_id AS dst, action_type AS type FROM event_archive
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
    UNION ALL
    SELECT batch_id, seller_id, product_id, 'PROPOSE' FROM event_archive
    WHERE seller_id IS NOT NULL AND product_id IS NOT NULL
),
first_seen AS (SELECT min(batch_id) AS batch_id FROM edge_rows GROUP BY src, dst, type),
new_edges AS (SELECT batch_id, count(*) AS n FROM first_seen GROUP BY batch_id),
weights AS (SELECT batch_id, count(*) AS w FROM edge_rows GROUP BY batch_id),
batches AS (SELECT batch_id, count(*) AS nb_rows FROM event_archive GROUP BY batch_id)
SELECT b.batch_id,
       b.nb_rows::BIGINT AS nb_rows,
       coalesce(n.n, 0)::BIGINT AS nb_new_edges,
       (sum(coalesce(n.n, 0)) OVER (ORDER BY b.batch_id))::BIGINT AS nb_edges,
       (sum(coalesce(w.w, 0)) OVER (ORDER BY b.batch_id))::BIGINT AS total_weight
FROM batches b LEFT JOIN new_edges n ON n.batch_id = b.batch_id LEFT JOIN weights w ON w.batch_id = b.batch_id
