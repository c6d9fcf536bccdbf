WITH e AS (
  SELECT *, replace(created_at, ' UTC', '')::TIMESTAMP AS ts FROM web_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL
), f AS (
  SELECT user_id, session_id, ts, traffic_source, min(sequence_number) OVER (PARTITION BY user_id, session_id) AS first, sequence_number FROM e
), s AS (
  SELECT user_id, session_id, min(ts) AS session_start, min(traffic_source) AS traffic_source FROM f WHERE sequence_number = first GROUP BY ALL
), o AS (
  SELECT id AS order_id, user_id, replace(created_at, ' UTC', '')::TIMESTAMP AS ts FROM shop_orders
)
SELECT order_id, session_id, session_start, traffic_source, date_sub('second', session_start, ts) AS seconds_before
FROM o LEFT JOIN s ON s.user_id = o.user_id AND session_start <= ts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY session_start DESC NULLS LAST, session_id) = 1
