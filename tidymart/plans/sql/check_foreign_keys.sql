-- Orphan child rows of the eight declared relationships of the raw tables.
WITH rel AS (
    SELECT 'products' AS child_table, 'distribution_center_id' AS child_column, 'distribution_centers' AS parent_table,
           distribution_center_id AS k, distribution_center_id IN (SELECT id FROM distribution_centers WHERE id IS NOT NULL) AS hit
    FROM products WHERE distribution_center_id IS NOT NULL
    UNION ALL SELECT 'inventory_items', 'product_id', 'products', product_id, product_id IN (SELECT id FROM products WHERE id IS NOT NULL)
    FROM inventory_items WHERE product_id IS NOT NULL
    UNION ALL SELECT 'order_items', 'product_id', 'products', product_id, product_id IN (SELECT id FROM products WHERE id IS NOT NULL)
    FROM order_items WHERE product_id IS NOT NULL
    UNION ALL SELECT 'order_items', 'order_id', 'shop_orders', order_id, order_id IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)
    FROM order_items WHERE order_id IS NOT NULL
    UNION ALL SELECT 'order_items', 'user_id', 'shop_users', user_id, user_id IN (SELECT id FROM shop_users WHERE id IS NOT NULL)
    FROM order_items WHERE user_id IS NOT NULL
    UNION ALL SELECT 'shop_orders', 'user_id', 'shop_users', user_id, user_id IN (SELECT id FROM shop_users WHERE id IS NOT NULL)
    FROM shop_orders WHERE user_id IS NOT NULL
    UNION ALL SELECT 'web_events', 'user_id', 'shop_users', user_id, user_id IN (SELECT id FROM shop_users WHERE id IS NOT NULL)
    FROM web_events WHERE user_id IS NOT NULL
    UNION ALL SELECT 'order_items', 'inventory_item_id', 'inventory_items', inventory_item_id,
           inventory_item_id IN (SELECT id FROM inventory_items WHERE id IS NOT NULL)
    FROM order_items WHERE inventory_item_id IS NOT NULL
)
SELECT child_table, child_column, parent_table, 'id' AS parent_column,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE NOT hit) AS orphan_rows,
       COUNT(DISTINCT k) FILTER (WHERE NOT hit) AS orphan_keys,
       COUNT(*) FILTER (WHERE NOT hit) = 0 AS passed
FROM rel GROUP BY child_table, child_column, parent_table
