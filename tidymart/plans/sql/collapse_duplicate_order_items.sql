-- One line per (order, product) with the lowest id and the number of lines as quantity.
SELECT MIN(id) AS id, order_id, product_id, COUNT(*) AS quantity
FROM order_items GROUP BY order_id, product_id
