-- Cleaned products with category, brand and department replaced by dimension ids.
WITH cp AS (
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
),
cat AS (
WITH v AS (SELECT COALESCE(brand, 'Unbranded') AS brand, category, department FROM products),
m AS (SELECT rtrim(lower(category)) AS k, MIN(category) AS name FROM v WHERE category IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
),
br AS (
WITH v AS (SELECT COALESCE(brand, 'Unbranded') AS brand, category, department FROM products),
m AS (SELECT rtrim(lower(brand)) AS k, MIN(brand) AS name FROM v WHERE brand IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
),
dep AS (
WITH v AS (SELECT COALESCE(brand, 'Unbranded') AS brand, category, department FROM products),
m AS (SELECT rtrim(lower(department)) AS k, MIN(department) AS name FROM v WHERE department IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
)
SELECT cp.id, cp.cost, cp.name, cp.retail_price, cp.sku, cp.distribution_center_id,
       cat.id AS category_id, br.id AS brand_id, dep.id AS department_id
FROM cp
LEFT JOIN cat ON rtrim(lower(cat.name)) = rtrim(lower(cp.category))
LEFT JOIN br ON rtrim(lower(br.name)) = rtrim(lower(cp.brand))
LEFT JOIN dep ON rtrim(lower(dep.name)) = rtrim(lower(cp.department))
