-- Orders with their four text times parsed to zone-less timestamps.
SELECT id, user_id, status,
       CAST(regexp_replace(created_at, ' UTC$', '') AS TIMESTAMP) AS created_at,
       CAST(regexp_replace(returned_at, ' UTC$', '') AS TIMESTAMP) AS returned_at,
       CAST(regexp_replace(shipped_at, ' UTC$', '') AS TIMESTAMP) AS shipped_at,
       CAST(regexp_replace(delivered_at, ' UTC$', '') AS TIMESTAMP) AS delivered_at,
       num_of_item
FROM shop_orders
