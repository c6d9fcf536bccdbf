WITH l AS (
  SELECT u.country, u.state, p.category, p.retail_price::DECIMAL(38, 8) AS price
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id AND o.status <> 'Cancelled'
    JOIN shop_users u ON u.id = o.user_id JOIN products p ON p.id = i.product_id
), s AS (
  SELECT country, state, sum(price)::DOUBLE AS of_state FROM l GROUP BY ALL
), c AS (
  SELECT country, category, sum(price)::DOUBLE AS of_category FROM l GROUP BY ALL
), t AS (
  SELECT country, sum(price)::DOUBLE AS of_country FROM l GROUP BY ALL
), x AS (
  SELECT country, state, category, count(*) AS units, sum(price)::DOUBLE AS revenue FROM l GROUP BY ALL
), r AS (
  SELECT s.country, s.state, c.category, coalesce(units, 0) AS units, coalesce(revenue, 0) AS revenue,
    CASE WHEN of_country <> 0 THEN of_state * of_category / of_country END AS expected_revenue
  FROM s JOIN c USING (country) JOIN t USING (country)
    LEFT JOIN x ON x.country = s.country AND x.state IS NOT DISTINCT FROM s.state AND x.category = c.category
)
SELECT *, CASE WHEN expected_revenue <> 0 THEN revenue / expected_revenue END AS ratio FROM r
