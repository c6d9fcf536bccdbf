-- Shipped share, in percent, of ordered-but-unsold stock units.
WITH c AS (
    SELECT COUNT(*) FILTER (WHERE o.created_at IS NOT NULL) AS ordered,
           COUNT(*) FILTER (WHERE o.created_at IS NOT NULL AND o.shipped_at IS NOT NULL) AS shipped
    FROM inventory_items inv
    JOIN order_items i ON inv.id = i.inventory_item_id
    JOIN shop_orders o ON i.order_id = o.id
    WHERE inv.sold_at IS NULL
)
SELECT CAST(shipped AS DOUBLE) / NULLIF(CAST(ordered AS DOUBLE), 0) * 100.0 AS pct_of_wrong_data FROM c
