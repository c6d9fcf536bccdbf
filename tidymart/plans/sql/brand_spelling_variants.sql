-- Brand members written more than one way, with their spellings and products.
WITH s AS (SELECT brand, COUNT(*) AS n FROM products WHERE brand IS NOT NULL GROUP BY brand)
SELECT MIN(brand) AS brand, MAX(brand) AS other_spelling, COUNT(*) AS spellings, CAST(SUM(n) AS BIGINT) AS products
FROM s GROUP BY rtrim(lower(brand)) HAVING COUNT(*) > 1
