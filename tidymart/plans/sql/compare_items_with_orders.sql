-- Each order line's copies of order fields next to the order's own values.
SELECT i.id AS item_id, i.order_id,
       i.user_id AS child_user_id, o.user_id AS parent_user_id,
       i.status AS child_status, o.status AS parent_status,
       CAST(regexp_replace(i.created_at, ' UTC$', '') AS TIMESTAMP) AS child_created_at,
       CAST(regexp_replace(o.created_at, ' UTC$', '') AS TIMESTAMP) AS parent_created_at,
       CAST(regexp_replace(i.shipped_at, ' UTC$', '') AS TIMESTAMP) AS child_shipped_at,
       CAST(regexp_replace(o.shipped_at, ' UTC$', '') AS TIMESTAMP) AS parent_shipped_at,
       CAST(regexp_replace(i.delivered_at, ' UTC$', '') AS TIMESTAMP) AS child_delivered_at,
       CAST(regexp_replace(o.delivered_at, ' UTC$', '') AS TIMESTAMP) AS parent_delivered_at,
       CAST(regexp_replace(i.returned_at, ' UTC$', '') AS TIMESTAMP) AS child_returned_at,
       CAST(regexp_replace(o.returned_at, ' UTC$', '') AS TIMESTAMP) AS parent_returned_at
FROM order_items i JOIN shop_orders o ON o.id = i.order_id
