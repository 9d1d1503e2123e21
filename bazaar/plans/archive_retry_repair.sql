-- The archive as if every batch had been stored once: a batch was stored as often
-- as the greatest number that divides the copies of all its distinct rows.
WITH counted AS (
    SELECT timestamp, user_id, user_city, product_id, product_cat, seller_id, action_type, price, event_time, batch_id,
           count(*) AS copies
    FROM event_archive
    GROUP BY ALL
),
stored AS (
    SELECT batch_id, list_reduce(list(copies), lambda a, b: gcd(a, b)) AS times
    FROM counted
    GROUP BY batch_id
)
SELECT timestamp, user_id, user_city, product_id, product_cat, seller_id, action_type, price, event_time, batch_id
FROM counted
JOIN stored USING (batch_id)
CROSS JOIN LATERAL (SELECT unnest(range(copies // times)))
