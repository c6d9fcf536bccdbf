-- The browsers dimension of the web events.
WITH v AS (SELECT browser FROM web_events),
m AS (SELECT rtrim(lower(browser)) AS k, MIN(browser) AS name FROM v WHERE browser IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
