-- Per monthly signup cohort: users, buyers, and buyers within ninety days of signing up.
WITH f AS (
    SELECT user_id, MIN(CAST(regexp_replace(created_at, ' UTC$', '') AS TIMESTAMP)) AS first_order
    FROM shop_orders WHERE status <> 'Cancelled' GROUP BY user_id
),
u AS (SELECT id, CAST(regexp_replace(created_at, ' UTC$', '') AS TIMESTAMP) AS signed_up FROM shop_users)
SELECT CAST(date_trunc('month', u.signed_up) AS DATE) AS cohort_month, COUNT(*) AS users, COUNT(f.first_order) AS buyers,
       COUNT(*) FILTER (WHERE f.first_order IS NOT NULL
                        AND date_sub('microsecond', u.signed_up, f.first_order) <= 7776000000000) AS buyers_90d
FROM u LEFT JOIN f ON f.user_id = u.id
GROUP BY 1
