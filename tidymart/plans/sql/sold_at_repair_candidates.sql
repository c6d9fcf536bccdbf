-- Unsold stock units sold by a shipped order, with the earliest ship time as the proposed sold time.
WITH lines AS (
    SELECT i.inventory_item_id, CAST(regexp_replace(o.shipped_at, ' UTC$', '') AS TIMESTAMP) AS shipped_at
    FROM order_items i JOIN shop_orders o ON o.id = i.order_id
    WHERE o.shipped_at IS NOT NULL
)
SELECT inv.id AS inventory_item_id, inv.product_id, MIN(l.shipped_at) AS proposed_sold_at, COUNT(*) AS shipped_lines
FROM inventory_items inv JOIN lines l ON l.inventory_item_id = inv.id
WHERE inv.sold_at IS NULL
GROUP BY inv.id, inv.product_id
