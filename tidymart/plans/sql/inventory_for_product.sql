-- All stock units of the best-selling product.
SELECT * FROM inventory_items WHERE product_id = 10000000001
