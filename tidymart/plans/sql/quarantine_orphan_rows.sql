WITH p AS (
  SELECT id, list_filter([CASE WHEN distribution_center_id IS NOT NULL AND distribution_center_id NOT IN (SELECT id FROM distribution_centers) THEN 'distribution_center_id' END], lambda x: x IS NOT NULL) AS broken, false AS inherited
  FROM products
), o AS (
  SELECT id, list_filter([CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM shop_users) THEN 'user_id' END], lambda x: x IS NOT NULL) AS broken, false AS inherited
  FROM shop_orders
), e AS (
  SELECT DISTINCT id, list_filter([CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM shop_users) THEN 'user_id' END], lambda x: x IS NOT NULL) AS broken, false AS inherited
  FROM web_events
), i AS (
  SELECT id, list_filter([CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM p WHERE len(broken) = 0) THEN 'product_id' END], lambda x: x IS NOT NULL) AS broken,
    product_id IN (SELECT id FROM products) AS inherited
  FROM inventory_items
), l AS (
  SELECT id,
    list_filter([
      CASE WHEN inventory_item_id IS NOT NULL AND inventory_item_id NOT IN (SELECT id FROM i WHERE len(broken) = 0) THEN 'inventory_item_id' END,
      CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM o WHERE len(broken) = 0) THEN 'order_id' END,
      CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM p WHERE len(broken) = 0) THEN 'product_id' END,
      CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM shop_users) THEN 'user_id' END], lambda x: x IS NOT NULL) AS broken,
    coalesce(inventory_item_id IN (SELECT id FROM inventory_items), true) AND coalesce(order_id IN (SELECT id FROM shop_orders), true)
      AND coalesce(product_id IN (SELECT id FROM products), true) AND coalesce(user_id IN (SELECT id FROM shop_users), true) AS inherited
  FROM order_items
)
SELECT table_name, id, broken AS broken_columns, inherited
FROM (
  SELECT 'products' AS table_name, * FROM p UNION ALL SELECT 'shop_orders', * FROM o UNION ALL SELECT 'web_events', * FROM e
  UNION ALL SELECT 'inventory_items', * FROM i UNION ALL SELECT 'order_items', * FROM l
)
WHERE len(broken) > 0
