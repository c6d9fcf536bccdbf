WITH v AS (
  SELECT uri, count(DISTINCT id) AS views, count(DISTINCT session_id) AS viewing_sessions FROM web_events GROUP BY uri
), s AS (
  SELECT i.product_id, count(*) AS units FROM order_items i JOIN shop_orders o ON o.id = i.order_id WHERE o.status <> 'Cancelled' GROUP BY ALL
)
SELECT p.id AS product_id, coalesce(views, 0) AS views, coalesce(viewing_sessions, 0) AS viewing_sessions, coalesce(units, 0) AS units,
  CASE WHEN views > 0 THEN coalesce(units, 0)::DOUBLE / views END AS units_per_view
FROM products p LEFT JOIN v ON uri = '/product/' || p.id LEFT JOIN s ON s.product_id = p.id
