-- Every archived row as stored.
SELECT "timestamp", user_id, user_city, product_id, product_cat, seller_id, action_type, price, event_time, batch_id
FROM event_archive
