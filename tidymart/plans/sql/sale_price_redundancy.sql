-- How often an order line's sale price equals its product's retail price.
WITH j AS (SELECT i.sale_price, p.retail_price FROM order_items i JOIN products p ON p.id = i.product_id),
c AS (SELECT COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE sale_price = retail_price) AS redundant_rows FROM j)
SELECT total_rows, redundant_rows, CASE WHEN total_rows > 0 THEN (redundant_rows * 100) // total_rows END AS redundancy_percentage
FROM c
