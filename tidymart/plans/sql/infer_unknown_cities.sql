WITH lku AS (
  SELECT column1, column2, min(column3) AS place FROM postal_lookup WHERE column3 IS NOT NULL GROUP BY ALL
), lke AS (
  SELECT column2, column4, min(column3) AS place FROM postal_lookup WHERE column3 IS NOT NULL GROUP BY ALL
), missing AS (
  SELECT 'shop_users' AS table_name, u.id, u.state, u.postal_code, place
  FROM shop_users u LEFT JOIN lku ON column2 = postal_code
    AND column1 = CASE country WHEN 'United States' THEN 'US' WHEN 'Spain' THEN 'ES' WHEN 'Brasil' THEN 'BR' WHEN 'Germany' THEN 'DE' END
  WHERE contains(lower(city), 'null')
  UNION
  SELECT 'web_events', e.id, e.state, e.postal_code, place
  FROM web_events e LEFT JOIN lke ON column2 = postal_code AND column4 = state
  WHERE contains(lower(city), 'null')
), known AS (
  SELECT 'u' AS t, id, state, postal_code, city FROM shop_users UNION SELECT 'e', id, state, postal_code, city FROM web_events
), counts AS (
  SELECT state, postal_code, city, count(*) AS n FROM known WHERE city <> 'Unknown' AND NOT contains(lower(city), 'null') GROUP BY ALL
), best AS (
  SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY state, postal_code ORDER BY n DESC, city) = 1
)
SELECT table_name, id, city, coalesce(n, 0) AS evidence_rows
FROM missing LEFT JOIN best USING (state, postal_code)
WHERE place IS NULL OR place = 'Unknown' OR contains(lower(place), 'null')
