-- Mean and total seconds from a session's first event to its final purchase.
WITH e AS (
    SELECT user_id, session_id, sequence_number AS seq, traffic_source,
           CAST(regexp_replace(created_at, ' UTC$', '') AS TIMESTAMP) AS ts,
           lower(event_type) = 'purchase' AS p
    FROM web_events WHERE session_id IS NOT NULL
),
r AS (
    SELECT e.*, MIN(seq) OVER w AS mn, MAX(CASE WHEN p THEN seq END) OVER w AS mx
    FROM e WINDOW w AS (PARTITION BY user_id, session_id)
),
s AS (
    SELECT user_id, session_id,
           ANY_VALUE(mn) AS start_seq_number, MIN(ts) FILTER (WHERE seq = mn) AS start_time,
           ANY_VALUE(mx) AS end_seq_number, MAX(ts) FILTER (WHERE p AND seq = mx) AS purchase_time,
           MIN(traffic_source) FILTER (WHERE seq = mn) AS traffic_source
    FROM r GROUP BY user_id, session_id
),
ps AS (
    SELECT user_id, session_id, start_seq_number, start_time, end_seq_number, purchase_time,
           date_sub('second', start_time, purchase_time) AS time_taken, traffic_source
    FROM s WHERE end_seq_number IS NOT NULL
)
SELECT COUNT(*) AS sessions,
       CAST(SUM(CAST(time_taken AS DECIMAL(38,8))) AS DOUBLE) / NULLIF(CAST(COUNT(time_taken) AS DOUBLE), 0) AS avg_time_taken,
       CAST(SUM(time_taken) AS BIGINT) AS total_time_taken
FROM ps
