-- Customers with at least one and at least two non-cancelled orders, per country.
WITH n AS (SELECT user_id, COUNT(*) AS n FROM shop_orders WHERE status <> 'Cancelled' GROUP BY user_id)
SELECT u.country, COUNT(*) AS customers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / COUNT(*) AS repeat_share
FROM n JOIN shop_users u ON u.id = n.user_id
GROUP BY u.country
