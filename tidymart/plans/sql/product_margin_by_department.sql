-- Products, those with a cost, and mean margin and margin percentage per department.
WITH rate AS (
    SELECT CAST(SUM(CAST(retail_price AS DECIMAL(38,8))) AS DOUBLE)
           / NULLIF(CAST(SUM(CAST(cost AS DECIMAL(38,8))) AS DOUBLE), 0) AS r
    FROM products
),
p AS (SELECT department, retail_price, COALESCE(cost, retail_price / NULLIF((SELECT r FROM rate), 0)) AS cost FROM products)
SELECT department, COUNT(*) AS products, COUNT(cost) AS products_with_cost,
       AVG(retail_price - cost) AS avg_margin,
       AVG(CASE WHEN retail_price > 0 THEN (retail_price - cost) / retail_price * 100.0 END) AS avg_margin_pct
FROM p GROUP BY department
