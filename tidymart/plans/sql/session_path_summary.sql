-- Distinct events, product views and cart events before each purchase session's final purchase.
WITH e AS (SELECT * FROM web_events WHERE session_id IS NOT NULL),
s AS (
    SELECT user_id, session_id, MAX(CASE WHEN lower(event_type) = 'purchase' THEN sequence_number END) AS end_seq
    FROM e GROUP BY user_id, session_id
)
SELECT s.user_id, s.session_id,
       COUNT(DISTINCT e.id) FILTER (WHERE e.sequence_number < s.end_seq) AS events_before_purchase,
       COUNT(DISTINCT e.id) FILTER (WHERE e.sequence_number < s.end_seq AND lower(e.event_type) = 'product') AS product_views,
       COUNT(DISTINCT e.id) FILTER (WHERE e.sequence_number < s.end_seq AND lower(e.event_type) = 'cart') AS cart_events
FROM s JOIN e ON e.user_id IS NOT DISTINCT FROM s.user_id AND e.session_id = s.session_id
WHERE s.end_seq IS NOT NULL
GROUP BY s.user_id, s.session_id
