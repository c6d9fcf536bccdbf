-- Mean hours from order to shipping and from shipping to delivery, per product's center.
WITH o AS (
    SELECT id,
           date_sub('microsecond', CAST(regexp_replace(created_at, ' UTC$', '') AS TIMESTAMP),
                    CAST(regexp_replace(shipped_at, ' UTC$', '') AS TIMESTAMP)) AS ship_us,
           date_sub('microsecond', CAST(regexp_replace(shipped_at, ' UTC$', '') AS TIMESTAMP),
                    CAST(regexp_replace(delivered_at, ' UTC$', '') AS TIMESTAMP)) AS deliver_us
    FROM shop_orders
),
l AS (
    SELECT p.distribution_center_id, o.ship_us, o.deliver_us
    FROM order_items i JOIN o ON o.id = i.order_id LEFT JOIN products p ON p.id = i.product_id
),
c AS (
    SELECT distribution_center_id, COUNT(ship_us) AS shipped_lines, SUM(CAST(ship_us AS DECIMAL(38,8))) AS ship_sum,
           COUNT(deliver_us) AS delivered_lines, SUM(CAST(deliver_us AS DECIMAL(38,8))) AS deliver_sum
    FROM l GROUP BY 1
)
SELECT c.distribution_center_id, d.name AS center_name,
       c.shipped_lines, CAST(ship_sum AS DOUBLE) / NULLIF(CAST(shipped_lines AS DOUBLE), 0) / 3600000000.0 AS avg_hours_to_ship,
       c.delivered_lines, CAST(deliver_sum AS DOUBLE) / NULLIF(CAST(delivered_lines AS DOUBLE), 0) / 3600000000.0 AS avg_hours_to_deliver
FROM c LEFT JOIN distribution_centers d ON d.id = c.distribution_center_id
