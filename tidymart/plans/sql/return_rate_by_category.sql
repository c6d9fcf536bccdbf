-- Share of sold units whose order was returned, per product category.
WITH sold AS (
    SELECT i.order_id, i.product_id, o.user_id, o.status, o.created_at,
           CAST(COALESCE(p.retail_price, 0) AS DECIMAL(38,8)) AS rev, p.category, p.id AS pid
    FROM order_items i
    JOIN shop_orders o ON o.id = i.order_id
    LEFT JOIN products p ON p.id = i.product_id
    WHERE o.status <> 'Cancelled'
)
SELECT category, COUNT(*) AS units, COUNT(*) FILTER (WHERE status = 'Returned') AS returned_units,
       CAST(COUNT(*) FILTER (WHERE status = 'Returned') AS DOUBLE) / COUNT(*) AS return_rate
FROM sold GROUP BY category
