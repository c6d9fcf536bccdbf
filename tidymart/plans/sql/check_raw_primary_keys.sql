-- Null, repeated and exactly repeated ids per raw table.
SELECT *, null_ids = 0 AND repeated_ids = 0 AS passed FROM (
SELECT 'distribution_centers' AS table_name,
       (SELECT COUNT(*) FROM distribution_centers) AS rows,
       (SELECT COUNT(*) FROM distribution_centers WHERE id IS NULL) AS null_ids,
       (SELECT COUNT(*) FROM (SELECT id FROM distribution_centers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS repeated_ids,
       (SELECT CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM distribution_centers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS surplus_rows,
       (SELECT COUNT(*) FROM distribution_centers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM distribution_centers)) AS exact_repeat_rows
UNION ALL
SELECT 'products' AS table_name,
       (SELECT COUNT(*) FROM products) AS rows,
       (SELECT COUNT(*) FROM products WHERE id IS NULL) AS null_ids,
       (SELECT COUNT(*) FROM (SELECT id FROM products WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS repeated_ids,
       (SELECT CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM products WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS surplus_rows,
       (SELECT COUNT(*) FROM products) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS exact_repeat_rows
UNION ALL
SELECT 'inventory_items' AS table_name,
       (SELECT COUNT(*) FROM inventory_items) AS rows,
       (SELECT COUNT(*) FROM inventory_items WHERE id IS NULL) AS null_ids,
       (SELECT COUNT(*) FROM (SELECT id FROM inventory_items WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS repeated_ids,
       (SELECT CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM inventory_items WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS surplus_rows,
       (SELECT COUNT(*) FROM inventory_items) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_items)) AS exact_repeat_rows
UNION ALL
SELECT 'shop_users' AS table_name,
       (SELECT COUNT(*) FROM shop_users) AS rows,
       (SELECT COUNT(*) FROM shop_users WHERE id IS NULL) AS null_ids,
       (SELECT COUNT(*) FROM (SELECT id FROM shop_users WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS repeated_ids,
       (SELECT CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM shop_users WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS surplus_rows,
       (SELECT COUNT(*) FROM shop_users) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_users)) AS exact_repeat_rows
UNION ALL
SELECT 'shop_orders' AS table_name,
       (SELECT COUNT(*) FROM shop_orders) AS rows,
       (SELECT COUNT(*) FROM shop_orders WHERE id IS NULL) AS null_ids,
       (SELECT COUNT(*) FROM (SELECT id FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS repeated_ids,
       (SELECT CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS surplus_rows,
       (SELECT COUNT(*) FROM shop_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS exact_repeat_rows
UNION ALL
SELECT 'order_items' AS table_name,
       (SELECT COUNT(*) FROM order_items) AS rows,
       (SELECT COUNT(*) FROM order_items WHERE id IS NULL) AS null_ids,
       (SELECT COUNT(*) FROM (SELECT id FROM order_items WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS repeated_ids,
       (SELECT CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM order_items WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS surplus_rows,
       (SELECT COUNT(*) FROM order_items) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items)) AS exact_repeat_rows
UNION ALL
SELECT 'web_events' AS table_name,
       (SELECT COUNT(*) FROM web_events) AS rows,
       (SELECT COUNT(*) FROM web_events WHERE id IS NULL) AS null_ids,
       (SELECT COUNT(*) FROM (SELECT id FROM web_events WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS repeated_ids,
       (SELECT CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM web_events WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS surplus_rows,
       (SELECT COUNT(*) FROM web_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM web_events)) AS exact_repeat_rows
)
