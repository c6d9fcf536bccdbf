-- Order lines whose copies of order fields differ from the order they belong to.
SELECT 'user_id' AS column_name, COUNT(*) AS joined_rows,
       COUNT(*) FILTER (WHERE i.user_id IS DISTINCT FROM o.user_id) AS differing_rows,
       COUNT(*) FILTER (WHERE i.user_id IS NULL AND o.user_id IS NOT NULL) AS null_copies
FROM order_items i JOIN shop_orders o ON o.id = i.order_id
UNION ALL
SELECT 'status' AS column_name, COUNT(*) AS joined_rows,
       COUNT(*) FILTER (WHERE i.status IS DISTINCT FROM o.status) AS differing_rows,
       COUNT(*) FILTER (WHERE i.status IS NULL AND o.status IS NOT NULL) AS null_copies
FROM order_items i JOIN shop_orders o ON o.id = i.order_id
UNION ALL
SELECT 'created_at' AS column_name, COUNT(*) AS joined_rows,
       COUNT(*) FILTER (WHERE CAST(regexp_replace(i.created_at, ' UTC$', '') AS TIMESTAMP) IS DISTINCT FROM CAST(regexp_replace(o.created_at, ' UTC$', '') AS TIMESTAMP)) AS differing_rows,
       COUNT(*) FILTER (WHERE CAST(regexp_replace(i.created_at, ' UTC$', '') AS TIMESTAMP) IS NULL AND CAST(regexp_replace(o.created_at, ' UTC$', '') AS TIMESTAMP) IS NOT NULL) AS null_copies
FROM order_items i JOIN shop_orders o ON o.id = i.order_id
UNION ALL
SELECT 'shipped_at' AS column_name, COUNT(*) AS joined_rows,
       COUNT(*) FILTER (WHERE CAST(regexp_replace(i.shipped_at, ' UTC$', '') AS TIMESTAMP) IS DISTINCT FROM CAST(regexp_replace(o.shipped_at, ' UTC$', '') AS TIMESTAMP)) AS differing_rows,
       COUNT(*) FILTER (WHERE CAST(regexp_replace(i.shipped_at, ' UTC$', '') AS TIMESTAMP) IS NULL AND CAST(regexp_replace(o.shipped_at, ' UTC$', '') AS TIMESTAMP) IS NOT NULL) AS null_copies
FROM order_items i JOIN shop_orders o ON o.id = i.order_id
UNION ALL
SELECT 'delivered_at' AS column_name, COUNT(*) AS joined_rows,
       COUNT(*) FILTER (WHERE CAST(regexp_replace(i.delivered_at, ' UTC$', '') AS TIMESTAMP) IS DISTINCT FROM CAST(regexp_replace(o.delivered_at, ' UTC$', '') AS TIMESTAMP)) AS differing_rows,
       COUNT(*) FILTER (WHERE CAST(regexp_replace(i.delivered_at, ' UTC$', '') AS TIMESTAMP) IS NULL AND CAST(regexp_replace(o.delivered_at, ' UTC$', '') AS TIMESTAMP) IS NOT NULL) AS null_copies
FROM order_items i JOIN shop_orders o ON o.id = i.order_id
UNION ALL
SELECT 'returned_at' AS column_name, COUNT(*) AS joined_rows,
       COUNT(*) FILTER (WHERE CAST(regexp_replace(i.returned_at, ' UTC$', '') AS TIMESTAMP) IS DISTINCT FROM CAST(regexp_replace(o.returned_at, ' UTC$', '') AS TIMESTAMP)) AS differing_rows,
       COUNT(*) FILTER (WHERE CAST(regexp_replace(i.returned_at, ' UTC$', '') AS TIMESTAMP) IS NULL AND CAST(regexp_replace(o.returned_at, ' UTC$', '') AS TIMESTAMP) IS NOT NULL) AS null_copies
FROM order_items i JOIN shop_orders o ON o.id = i.order_id
