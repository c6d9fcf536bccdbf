WITH bound AS (
  SELECT min(id) + (max(id) - min(id)) * 9 // 10 AS last FROM web_events
), events AS (
  SELECT user_id, session_id, {'seq': sequence_number, 'ts': replace(created_at, ' UTC', '')::TIMESTAMP} AS e, lower(event_type) = 'purchase' AS bought, id <= last AS loaded
  FROM web_events, bound WHERE session_id IS NOT NULL
), s AS (
  SELECT user_id, session_id, min(e) AS a, max(e) FILTER (WHERE bought) AS b, min(e) FILTER (WHERE loaded) AS old_a, max(e) FILTER (WHERE bought AND loaded) AS old_b
  FROM events GROUP BY ALL
)
SELECT user_id, session_id, a.seq AS start_seq_number, a.ts AS start_time, b.seq AS end_seq_number, b.ts AS purchase_time,
  date_sub('second', a.ts, b.ts) AS time_taken, CASE WHEN old_b IS NULL THEN 'added' ELSE 'updated' END AS change
FROM s WHERE b IS NOT NULL AND (old_b IS NULL OR old_a <> a OR old_b <> b)
