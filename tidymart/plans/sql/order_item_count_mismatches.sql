-- Orders whose stored num_of_item differs from their number of order lines.
WITH n AS (SELECT order_id, COUNT(*) AS c FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.id AS order_id, o.num_of_item, COALESCE(n.c, 0) AS item_rows
FROM shop_orders o LEFT JOIN n ON n.order_id = o.id
WHERE o.num_of_item IS NULL OR o.num_of_item <> COALESCE(n.c, 0)
