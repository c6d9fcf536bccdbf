-- The three best-selling brands by revenue in each product category.
WITH bm AS (
    SELECT rtrim(lower(COALESCE(brand, 'Unbranded'))) AS k, MIN(COALESCE(brand, 'Unbranded')) AS name FROM products GROUP BY 1
),
lines AS (
    SELECT p.category, bm.name AS brand, CAST(p.retail_price AS DECIMAL(38,8)) AS rev
    FROM order_items i
    JOIN shop_orders o ON o.id = i.order_id
    JOIN products p ON p.id = i.product_id
    LEFT JOIN bm ON bm.k = rtrim(lower(COALESCE(p.brand, 'Unbranded')))
    WHERE o.status <> 'Cancelled'
),
b AS (SELECT category, brand, CAST(SUM(rev) AS DOUBLE) AS revenue, COUNT(*) AS units FROM lines GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, brand) AS rank FROM b)
SELECT category, CAST(rank AS INTEGER) AS rank, brand, revenue, units FROM r WHERE rank <= 3
