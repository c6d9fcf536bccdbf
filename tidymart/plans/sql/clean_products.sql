-- Products with null cost filled from the retail-to-cost rate, null name and brand filled.
WITH rate AS (
    SELECT CAST(SUM(CAST(retail_price AS DECIMAL(38,8))) AS DOUBLE)
           / NULLIF(CAST(SUM(CAST(cost AS DECIMAL(38,8))) AS DOUBLE), 0) AS r
    FROM products
)
SELECT id,
       COALESCE(cost, retail_price / NULLIF((SELECT r FROM rate), 0)) AS cost,
       category,
       COALESCE(name, 'Unnamed') AS name,
       COALESCE(brand, 'Unbranded') AS brand,
       retail_price, department, sku, distribution_center_id
FROM products
