-- Stock units whose cost is missing, before repair.
SELECT * FROM inventory_items WHERE cost IS NULL
