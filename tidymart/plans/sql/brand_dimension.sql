-- The brands dimension of the cleaned products.
WITH v AS (SELECT COALESCE(brand, 'Unbranded') AS brand, category, department FROM products),
m AS (SELECT rtrim(lower(brand)) AS k, MIN(brand) AS name FROM v WHERE brand IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
