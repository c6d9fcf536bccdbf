-- The event types dimension of the web events.
WITH v AS (SELECT event_type FROM web_events),
m AS (SELECT rtrim(lower(event_type)) AS k, MIN(event_type) AS name FROM v WHERE event_type IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
