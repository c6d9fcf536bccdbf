-- Stock units with no sold time that were ordered, and ordered and shipped.
SELECT COUNT(*) AS werent_sold_in_total,
       COUNT(*) FILTER (WHERE o.created_at IS NOT NULL) AS werent_sold_but_were_ordered_in_total,
       COUNT(*) FILTER (WHERE o.created_at IS NOT NULL AND o.shipped_at IS NOT NULL) AS werent_sold_but_were_ordered_and_shipped_in_total
FROM inventory_items inv
JOIN order_items i ON inv.id = i.inventory_item_id
JOIN shop_orders o ON i.order_id = o.id
WHERE inv.sold_at IS NULL
