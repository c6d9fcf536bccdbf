-- Orders per user country and order status.
SELECT u.country, o.status, COUNT(*) AS orders
FROM shop_orders o LEFT JOIN shop_users u ON u.id = o.user_id
GROUP BY u.country, o.status
