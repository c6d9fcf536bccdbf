-- Stock units: cost from the inventory's own rate, name and brand back-filled from the
-- cleaned products, times parsed.
WITH irate AS (
    SELECT CAST(SUM(CAST(product_retail_price AS DECIMAL(38,8))) AS DOUBLE)
           / NULLIF(CAST(SUM(CAST(cost AS DECIMAL(38,8))) AS DOUBLE), 0) AS r
    FROM inventory_items
),
cp AS (
    SELECT id, COALESCE(name, 'Unnamed') AS name, COALESCE(brand, 'Unbranded') AS brand FROM products
)
SELECT i.id, i.product_id,
       CAST(regexp_replace(i.created_at, ' UTC$', '') AS TIMESTAMP) AS created_at,
       CAST(regexp_replace(i.sold_at, ' UTC$', '') AS TIMESTAMP) AS sold_at,
       COALESCE(i.cost, i.product_retail_price / NULLIF((SELECT r FROM irate), 0)) AS cost,
       i.product_category,
       COALESCE(i.product_name, cp.name) AS product_name,
       COALESCE(i.product_brand, cp.brand) AS product_brand,
       i.product_retail_price, i.product_department, i.product_sku, i.product_distribution_center_id
FROM inventory_items i
LEFT JOIN cp ON cp.id = i.product_id
