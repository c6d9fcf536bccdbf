-- Stock units whose product copies differ from the product row they point at.
WITH j AS (SELECT i.*, p.category, p.name, p.brand, p.retail_price, p.department, p.sku, p.distribution_center_id
           FROM inventory_items i JOIN products p ON p.id = i.product_id)
SELECT 'product_category' AS copy_column, 'category' AS product_column, COUNT(*) AS joined_rows,
       COUNT(*) FILTER (WHERE product_category IS DISTINCT FROM category) AS differing_rows,
       COUNT(*) FILTER (WHERE product_category IS NULL AND category IS NOT NULL) AS null_copies FROM j
UNION ALL SELECT 'product_name', 'name', COUNT(*), COUNT(*) FILTER (WHERE product_name IS DISTINCT FROM name),
       COUNT(*) FILTER (WHERE product_name IS NULL AND name IS NOT NULL) FROM j
UNION ALL SELECT 'product_brand', 'brand', COUNT(*), COUNT(*) FILTER (WHERE product_brand IS DISTINCT FROM brand),
       COUNT(*) FILTER (WHERE product_brand IS NULL AND brand IS NOT NULL) FROM j
UNION ALL SELECT 'product_retail_price', 'retail_price', COUNT(*), COUNT(*) FILTER (WHERE product_retail_price IS DISTINCT FROM retail_price),
       COUNT(*) FILTER (WHERE product_retail_price IS NULL AND retail_price IS NOT NULL) FROM j
UNION ALL SELECT 'product_department', 'department', COUNT(*), COUNT(*) FILTER (WHERE product_department IS DISTINCT FROM department),
       COUNT(*) FILTER (WHERE product_department IS NULL AND department IS NOT NULL) FROM j
UNION ALL SELECT 'product_sku', 'sku', COUNT(*), COUNT(*) FILTER (WHERE product_sku IS DISTINCT FROM sku),
       COUNT(*) FILTER (WHERE product_sku IS NULL AND sku IS NOT NULL) FROM j
UNION ALL SELECT 'product_distribution_center_id', 'distribution_center_id', COUNT(*),
       COUNT(*) FILTER (WHERE product_distribution_center_id IS DISTINCT FROM distribution_center_id),
       COUNT(*) FILTER (WHERE product_distribution_center_id IS NULL AND distribution_center_id IS NOT NULL) FROM j
