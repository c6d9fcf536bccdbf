-- Lines of the eight orders with the most lines, with the order's status and time.
WITH picked AS (
    SELECT order_id FROM order_items GROUP BY order_id ORDER BY COUNT(*) DESC, order_id LIMIT 8
)
SELECT i.order_id, i.product_id, i.id AS item_id, o.status AS order_status,
       CAST(regexp_replace(o.created_at, ' UTC$', '') AS TIMESTAMP) AS order_created_at
FROM order_items i JOIN shop_orders o ON o.id = i.order_id
WHERE i.order_id IN (SELECT order_id FROM picked)
ORDER BY i.order_id NULLS FIRST, i.product_id NULLS FIRST, i.id NULLS FIRST
