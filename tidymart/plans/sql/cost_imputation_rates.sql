-- The retail-to-cost rate per table, by the project's formula and over complete pairs.
SELECT 'products' AS table_name,
       CAST(SUM(CAST(retail_price AS DECIMAL(38,8))) AS DOUBLE) / NULLIF(CAST(SUM(CAST(cost AS DECIMAL(38,8))) AS DOUBLE), 0) AS rate,
       CAST(SUM(CAST(retail_price AS DECIMAL(38,8))) FILTER (WHERE cost IS NOT NULL) AS DOUBLE)
         / NULLIF(CAST(SUM(CAST(cost AS DECIMAL(38,8))) FILTER (WHERE retail_price IS NOT NULL) AS DOUBLE), 0) AS paired_rate
FROM products
UNION ALL
SELECT 'inventory_items',
       CAST(SUM(CAST(product_retail_price AS DECIMAL(38,8))) AS DOUBLE) / NULLIF(CAST(SUM(CAST(cost AS DECIMAL(38,8))) AS DOUBLE), 0),
       CAST(SUM(CAST(product_retail_price AS DECIMAL(38,8))) FILTER (WHERE cost IS NOT NULL) AS DOUBLE)
         / NULLIF(CAST(SUM(CAST(cost AS DECIMAL(38,8))) FILTER (WHERE product_retail_price IS NOT NULL) AS DOUBLE), 0)
FROM inventory_items
