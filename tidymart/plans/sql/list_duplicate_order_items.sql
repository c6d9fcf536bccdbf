-- Surplus lines of each (order, product) pair with their position by id.
SELECT id, order_id, product_id, row_num FROM (
    SELECT id, order_id, product_id,
           row_number() OVER (PARTITION BY order_id, product_id ORDER BY id) AS row_num
    FROM order_items
) WHERE row_num > 1
