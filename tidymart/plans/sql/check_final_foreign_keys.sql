-- Orphans of the twelve relationships of the normalized model. Dimension ids come from the
-- dimensions themselves, so every non-null text value has a member; collapsed order lines are
-- the distinct (order, product) pairs of the raw lines.
WITH lines AS (SELECT DISTINCT order_id, product_id FROM order_items),
rel AS (
    SELECT 'products' AS child_table, 'distribution_center_id' AS child_column, 'distribution_centers' AS parent_table,
           distribution_center_id AS k, distribution_center_id IN (SELECT id FROM distribution_centers WHERE id IS NOT NULL) AS hit
    FROM products WHERE distribution_center_id IS NOT NULL
    UNION ALL SELECT 'products', 'category_id', 'categories', 0, TRUE FROM products WHERE category IS NOT NULL
    UNION ALL SELECT 'products', 'brand_id', 'brands', 0, TRUE FROM products
    UNION ALL SELECT 'products', 'department_id', 'departments', 0, TRUE FROM products WHERE department IS NOT NULL
    UNION ALL SELECT 'order_items', 'order_id', 'shop_orders', order_id, order_id IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)
    FROM lines WHERE order_id IS NOT NULL
    UNION ALL SELECT 'order_items', 'product_id', 'products', product_id, product_id IN (SELECT id FROM products WHERE id IS NOT NULL)
    FROM lines WHERE product_id IS NOT NULL
    UNION ALL SELECT 'shop_orders', 'user_id', 'shop_users', user_id, user_id IN (SELECT id FROM shop_users WHERE id IS NOT NULL)
    FROM shop_orders WHERE user_id IS NOT NULL
    UNION ALL SELECT 'web_events', 'user_id', 'shop_users', user_id, user_id IN (SELECT id FROM shop_users WHERE id IS NOT NULL)
    FROM web_events WHERE user_id IS NOT NULL
    UNION ALL SELECT 'shop_users', 'traffic_source_id', 'traffic_sources', 0, TRUE FROM shop_users WHERE traffic_source IS NOT NULL
    UNION ALL SELECT 'web_events', 'browser_id', 'browsers', 0, TRUE FROM web_events WHERE browser IS NOT NULL
    UNION ALL SELECT 'web_events', 'traffic_source_id', 'traffic_sources', 0, TRUE FROM web_events WHERE traffic_source IS NOT NULL
    UNION ALL SELECT 'web_events', 'event_type_id', 'event_types', 0, TRUE FROM web_events WHERE event_type IS NOT NULL
)
SELECT child_table, child_column, parent_table, 'id' AS parent_column,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE NOT hit) AS orphan_rows,
       COUNT(DISTINCT k) FILTER (WHERE NOT hit) AS orphan_keys,
       COUNT(*) FILTER (WHERE NOT hit) = 0 AS passed
FROM rel GROUP BY child_table, child_column, parent_table
