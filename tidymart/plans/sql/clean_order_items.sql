-- Order lines with their four text times parsed to zone-less timestamps.
SELECT id, order_id, user_id, product_id, inventory_item_id, status,
       CAST(regexp_replace(created_at, ' UTC$', '') AS TIMESTAMP) AS created_at,
       CAST(regexp_replace(shipped_at, ' UTC$', '') AS TIMESTAMP) AS shipped_at,
       CAST(regexp_replace(delivered_at, ' UTC$', '') AS TIMESTAMP) AS delivered_at,
       CAST(regexp_replace(returned_at, ' UTC$', '') AS TIMESTAMP) AS returned_at,
       sale_price
FROM order_items
