-- Orders whose times are out of order or disagree with their status.
WITH o AS (
    SELECT status,
           CAST(regexp_replace(created_at, ' UTC$', '') AS TIMESTAMP) AS created_at,
           CAST(regexp_replace(returned_at, ' UTC$', '') AS TIMESTAMP) AS returned_at,
           CAST(regexp_replace(shipped_at, ' UTC$', '') AS TIMESTAMP) AS shipped_at,
           CAST(regexp_replace(delivered_at, ' UTC$', '') AS TIMESTAMP) AS delivered_at
    FROM shop_orders
)
SELECT COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE shipped_at < created_at) AS shipped_before_created,
       COUNT(*) FILTER (WHERE delivered_at < shipped_at) AS delivered_before_shipped,
       COUNT(*) FILTER (WHERE returned_at < delivered_at) AS returned_before_delivered,
       COUNT(*) FILTER (WHERE status = 'Returned' AND returned_at IS NULL) AS returned_without_time,
       COUNT(*) FILTER (WHERE status IN ('Shipped', 'Complete', 'Returned') AND shipped_at IS NULL) AS shipped_without_time
FROM o
