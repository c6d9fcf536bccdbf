-- Distinct events, sessions and users reaching each event type.
SELECT event_type, COUNT(DISTINCT id) AS events, COUNT(DISTINCT session_id) AS sessions, COUNT(DISTINCT user_id) AS users
FROM web_events GROUP BY event_type
