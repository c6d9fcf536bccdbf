WITH o AS (
  SELECT id AS order_id, status, created_at >= '2024-01-01 00:00:00' AS new,
    greatest(created_at, coalesce(shipped_at, ''), coalesce(delivered_at, ''), coalesce(returned_at, '')) >= '2024-01-01 00:00:00' AS late
  FROM shop_orders
), l AS (
  SELECT order_id, count(DISTINCT product_id) AS lines, count(*) AS units, max(created_at) >= '2024-01-01 00:00:00' AS late FROM order_items GROUP BY ALL
)
SELECT o.order_id, status, CASE WHEN new THEN 'added' ELSE 'updated' END AS change, coalesce(lines, 0) AS lines, coalesce(units, 0) AS units
FROM o LEFT JOIN l USING (order_id)
WHERE o.late OR l.late
