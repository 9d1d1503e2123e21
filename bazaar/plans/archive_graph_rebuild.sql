-- Degrees of the graph rebuilt from every archived row.
WITH edges AS (
    SELECT DISTINCT src, dst, type FROM (
        SELECT user_id AS src, product_id AS dst, action_type AS type FROM event_archive
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL
        UNION ALL
        SELECT seller_id, product_id, 'PROPOSE' FROM event_archive
        WHERE seller_id IS NOT NULL AND product_id IS NOT NULL
    )
),
vertices AS (
    SELECT user_id AS id, 'user' AS type FROM event_archive WHERE user_id IS NOT NULL
    UNION
    SELECT seller_id, 'seller' FROM event_archive WHERE seller_id IS NOT NULL
    UNION
    SELECT product_id, 'product' FROM event_archive WHERE product_id IS NOT NULL
),
ins AS (SELECT dst AS id, count(*) AS n FROM edges GROUP BY dst),
outs AS (SELECT src AS id, count(*) AS n FROM edges GROUP BY src)
SELECT vertices.id, vertices.type,
       coalesce(ins.n, 0)::BIGINT AS in_degree, coalesce(outs.n, 0)::BIGINT AS out_degree,
       (coalesce(ins.n, 0) + coalesce(outs.n, 0))::BIGINT AS degree
FROM vertices LEFT JOIN ins ON ins.id = vertices.id LEFT JOIN outs ON outs.id = vertices.id
