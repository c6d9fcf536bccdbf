-- Sales per user country and calendar month of the order.
WITH sold AS (
    SELECT i.order_id, i.product_id, o.user_id, o.status, o.created_at,
           CAST(COALESCE(p.retail_price, 0) AS DECIMAL(38,8)) AS rev, p.category, p.id AS pid
    FROM order_items i
    JOIN shop_orders o ON o.id = i.order_id
    LEFT JOIN products p ON p.id = i.product_id
    WHERE o.status <> 'Cancelled'
)
SELECT u.country, CAST(date_trunc('month', CAST(regexp_replace(s.created_at, ' UTC$', '') AS TIMESTAMP)) AS DATE) AS month,
       COUNT(DISTINCT s.order_id) AS orders, COUNT(*) AS units, CAST(SUM(s.rev) AS DOUBLE) AS revenue
FROM sold s LEFT JOIN shop_users u ON u.id = s.user_id
GROUP BY 1, 2
