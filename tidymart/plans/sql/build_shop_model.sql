-- The audit figures of the whole flow, measured before any column is dropped.
WITH unsold AS (
SELECT COUNT(*) AS werent_sold_in_total,
       COUNT(*) FILTER (WHERE o.created_at IS NOT NULL) AS werent_sold_but_were_ordered_in_total,
       COUNT(*) FILTER (WHERE o.created_at IS NOT NULL AND o.shipped_at IS NOT NULL) AS werent_sold_but_were_ordered_and_shipped_in_total
FROM inventory_items inv
JOIN order_items i ON inv.id = i.inventory_item_id
JOIN shop_orders o ON i.order_id = o.id
WHERE inv.sold_at IS NULL
),
price AS (
WITH j AS (SELECT i.sale_price, p.retail_price FROM order_items i JOIN products p ON p.id = i.product_id),
c AS (SELECT COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE sale_price = retail_price) AS redundant_rows FROM j)
SELECT total_rows, redundant_rows, CASE WHEN total_rows > 0 THEN (redundant_rows * 100) // total_rows END AS redundancy_percentage
FROM c
),
mismatched AS (
    SELECT COUNT(*) AS mismatched_orders FROM (
WITH n AS (SELECT order_id, COUNT(*) AS c FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.id AS order_id, o.num_of_item, COALESCE(n.c, 0) AS item_rows
FROM shop_orders o LEFT JOIN n ON n.order_id = o.id
WHERE o.num_of_item IS NULL OR o.num_of_item <> COALESCE(n.c, 0)
    )
)
SELECT 'unsold_inventory_counts' AS step, 'werent_sold_in_total' AS measure, CAST(werent_sold_in_total AS DOUBLE) AS value FROM unsold
UNION ALL SELECT 'unsold_inventory_counts', 'werent_sold_but_were_ordered_in_total', CAST(werent_sold_but_were_ordered_in_total AS DOUBLE) FROM unsold
UNION ALL SELECT 'unsold_inventory_counts', 'werent_sold_but_were_ordered_and_shipped_in_total', CAST(werent_sold_but_were_ordered_and_shipped_in_total AS DOUBLE) FROM unsold
UNION ALL SELECT 'sold_at_inconsistency_pct', 'pct_of_wrong_data',
    CAST(werent_sold_but_were_ordered_and_shipped_in_total AS DOUBLE) / NULLIF(CAST(werent_sold_but_were_ordered_in_total AS DOUBLE), 0) * 100.0 FROM unsold
UNION ALL SELECT 'sale_price_redundancy', 'total_rows', CAST(total_rows AS DOUBLE) FROM price
UNION ALL SELECT 'sale_price_redundancy', 'redundant_rows', CAST(redundant_rows AS DOUBLE) FROM price
UNION ALL SELECT 'sale_price_redundancy', 'redundancy_percentage', CAST(redundancy_percentage AS DOUBLE) FROM price
UNION ALL SELECT 'order_item_count_mismatches', 'mismatched_orders', CAST(mismatched_orders AS DOUBLE) FROM mismatched
