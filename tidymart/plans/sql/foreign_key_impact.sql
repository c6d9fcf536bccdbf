-- Relationships touching inventory_items and the child rows using each.
SELECT 'FK_inventory_items_products' AS foreign_key_name, 'inventory_items' AS table_name, 'product_id' AS column_name,
       'products' AS referenced_table, 'id' AS referenced_column,
       (SELECT COUNT(*) FROM inventory_items WHERE product_id IN (SELECT id FROM products WHERE id IS NOT NULL)) AS rows_using
UNION ALL
SELECT 'FK_order_items_inventory_items', 'order_items', 'inventory_item_id', 'inventory_items', 'id',
       (SELECT COUNT(*) FROM order_items WHERE inventory_item_id IN (SELECT id FROM inventory_items WHERE id IS NOT NULL))
