-- Does product_id determine each product copy column of inventory_items?
SELECT *, violating_values = 0 AS holds FROM (
SELECT 'product_id' AS determinant, 'product_category' AS dependent,
       (SELECT COUNT(DISTINCT product_id) FROM inventory_items) AS determinant_values,
       (SELECT COUNT(*) FROM (SELECT product_id FROM inventory_items WHERE product_id IS NOT NULL GROUP BY product_id
                              HAVING COUNT(DISTINCT product_category) + MAX(CASE WHEN product_category IS NULL THEN 1 ELSE 0 END) > 1)) AS violating_values
UNION ALL
SELECT 'product_id' AS determinant, 'product_name' AS dependent,
       (SELECT COUNT(DISTINCT product_id) FROM inventory_items) AS determinant_values,
       (SELECT COUNT(*) FROM (SELECT product_id FROM inventory_items WHERE product_id IS NOT NULL GROUP BY product_id
                              HAVING COUNT(DISTINCT product_name) + MAX(CASE WHEN product_name IS NULL THEN 1 ELSE 0 END) > 1)) AS violating_values
UNION ALL
SELECT 'product_id' AS determinant, 'product_brand' AS dependent,
       (SELECT COUNT(DISTINCT product_id) FROM inventory_items) AS determinant_values,
       (SELECT COUNT(*) FROM (SELECT product_id FROM inventory_items WHERE product_id IS NOT NULL GROUP BY product_id
                              HAVING COUNT(DISTINCT product_brand) + MAX(CASE WHEN product_brand IS NULL THEN 1 ELSE 0 END) > 1)) AS violating_values
UNION ALL
SELECT 'product_id' AS determinant, 'product_retail_price' AS dependent,
       (SELECT COUNT(DISTINCT product_id) FROM inventory_items) AS determinant_values,
       (SELECT COUNT(*) FROM (SELECT product_id FROM inventory_items WHERE product_id IS NOT NULL GROUP BY product_id
                              HAVING COUNT(DISTINCT product_retail_price) + MAX(CASE WHEN product_retail_price IS NULL THEN 1 ELSE 0 END) > 1)) AS violating_values
UNION ALL
SELECT 'product_id' AS determinant, 'product_department' AS dependent,
       (SELECT COUNT(DISTINCT product_id) FROM inventory_items) AS determinant_values,
       (SELECT COUNT(*) FROM (SELECT product_id FROM inventory_items WHERE product_id IS NOT NULL GROUP BY product_id
                              HAVING COUNT(DISTINCT product_department) + MAX(CASE WHEN product_department IS NULL THEN 1 ELSE 0 END) > 1)) AS violating_values
UNION ALL
SELECT 'product_id' AS determinant, 'product_sku' AS dependent,
       (SELECT COUNT(DISTINCT product_id) FROM inventory_items) AS determinant_values,
       (SELECT COUNT(*) FROM (SELECT product_id FROM inventory_items WHERE product_id IS NOT NULL GROUP BY product_id
                              HAVING COUNT(DISTINCT product_sku) + MAX(CASE WHEN product_sku IS NULL THEN 1 ELSE 0 END) > 1)) AS violating_values
UNION ALL
SELECT 'product_id' AS determinant, 'product_distribution_center_id' AS dependent,
       (SELECT COUNT(DISTINCT product_id) FROM inventory_items) AS determinant_values,
       (SELECT COUNT(*) FROM (SELECT product_id FROM inventory_items WHERE product_id IS NOT NULL GROUP BY product_id
                              HAVING COUNT(DISTINCT product_distribution_center_id) + MAX(CASE WHEN product_distribution_center_id IS NULL THEN 1 ELSE 0 END) > 1)) AS violating_values
UNION ALL
SELECT 'product_id' AS determinant, 'cost' AS dependent,
       (SELECT COUNT(DISTINCT product_id) FROM inventory_items) AS determinant_values,
       (SELECT COUNT(*) FROM (SELECT product_id FROM inventory_items WHERE product_id IS NOT NULL GROUP BY product_id
                              HAVING COUNT(DISTINCT cost) + MAX(CASE WHEN cost IS NULL THEN 1 ELSE 0 END) > 1)) AS violating_values
)
