-- Does order_id determine each order field copied into order_items?
SELECT *, violating_values = 0 AS holds FROM (
SELECT 'order_id' AS determinant, 'user_id' AS dependent,
       (SELECT COUNT(DISTINCT order_id) FROM order_items) AS determinant_values,
       (SELECT COUNT(*) FROM (SELECT order_id FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
                              HAVING COUNT(DISTINCT user_id) + MAX(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) > 1)) AS violating_values
UNION ALL
SELECT 'order_id' AS determinant, 'status' AS dependent,
       (SELECT COUNT(DISTINCT order_id) FROM order_items) AS determinant_values,
       (SELECT COUNT(*) FROM (SELECT order_id FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
                              HAVING COUNT(DISTINCT status) + MAX(CASE WHEN status IS NULL THEN 1 ELSE 0 END) > 1)) AS violating_values
UNION ALL
SELECT 'order_id' AS determinant, 'shipped_at' AS dependent,
       (SELECT COUNT(DISTINCT order_id) FROM order_items) AS determinant_values,
       (SELECT COUNT(*) FROM (SELECT order_id FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
                              HAVING COUNT(DISTINCT shipped_at) + MAX(CASE WHEN shipped_at IS NULL THEN 1 ELSE 0 END) > 1)) AS violating_values
UNION ALL
SELECT 'order_id' AS determinant, 'delivered_at' AS dependent,
       (SELECT COUNT(DISTINCT order_id) FROM order_items) AS determinant_values,
       (SELECT COUNT(*) FROM (SELECT order_id FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
                              HAVING COUNT(DISTINCT delivered_at) + MAX(CASE WHEN delivered_at IS NULL THEN 1 ELSE 0 END) > 1)) AS violating_values
UNION ALL
SELECT 'order_id' AS determinant, 'returned_at' AS dependent,
       (SELECT COUNT(DISTINCT order_id) FROM order_items) AS determinant_values,
       (SELECT COUNT(*) FROM (SELECT order_id FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
                              HAVING COUNT(DISTINCT returned_at) + MAX(CASE WHEN returned_at IS NULL THEN 1 ELSE 0 END) > 1)) AS violating_values
UNION ALL
SELECT 'order_id' AS determinant, 'created_at' AS dependent,
       (SELECT COUNT(DISTINCT order_id) FROM order_items) AS determinant_values,
       (SELECT COUNT(*) FROM (SELECT order_id FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
                              HAVING COUNT(DISTINCT created_at) + MAX(CASE WHEN created_at IS NULL THEN 1 ELSE 0 END) > 1)) AS violating_values
)
