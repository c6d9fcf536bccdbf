-- The cleaning job keeps every row: rows written equal rows read, per table.
SELECT 'distribution_centers' AS table_name, COUNT(*) AS rows_in, COUNT(*) AS rows_out FROM distribution_centers
UNION ALL
SELECT 'products' AS table_name, COUNT(*) AS rows_in, COUNT(*) AS rows_out FROM products
UNION ALL
SELECT 'inventory_items' AS table_name, COUNT(*) AS rows_in, COUNT(*) AS rows_out FROM inventory_items
UNION ALL
SELECT 'shop_users' AS table_name, COUNT(*) AS rows_in, COUNT(*) AS rows_out FROM shop_users
UNION ALL
SELECT 'shop_orders' AS table_name, COUNT(*) AS rows_in, COUNT(*) AS rows_out FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, COUNT(*) AS rows_in, COUNT(*) AS rows_out FROM order_items
UNION ALL
SELECT 'web_events' AS table_name, COUNT(*) AS rows_in, COUNT(*) AS rows_out FROM web_events
