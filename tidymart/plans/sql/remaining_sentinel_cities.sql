-- Cities still holding the sentinel text after the repair of users and web events.
WITH lku AS (
    SELECT column1, column2, MIN(column3) AS place FROM postal_lookup WHERE column3 IS NOT NULL GROUP BY 1, 2
),
lke AS (
    SELECT column2, column4, MIN(column3) AS place FROM postal_lookup WHERE column3 IS NOT NULL GROUP BY 1, 2
),
u AS (
    SELECT s.city, lku.place FROM shop_users s
    LEFT JOIN lku ON lku.column1 = CASE s.country WHEN 'United States' THEN 'US' WHEN 'Spain' THEN 'ES'
                                                  WHEN 'Brasil' THEN 'BR' WHEN 'Germany' THEN 'DE' END
                 AND lku.column2 = s.postal_code
),
e AS (
    SELECT w.city, lke.place FROM web_events w
    LEFT JOIN lke ON lke.column2 = w.postal_code AND lke.column4 = w.state
),
fixed AS (
    SELECT 'shop_users' AS table_name, CASE WHEN contains(lower(city), 'null') AND place IS NOT NULL THEN place ELSE city END AS c FROM u
    UNION ALL
    SELECT 'web_events', CASE WHEN contains(lower(city), 'null') AND place IS NOT NULL THEN place ELSE city END FROM e
),
final AS (
    SELECT table_name, CASE WHEN contains(lower(c), 'null') THEN 'Unknown' ELSE c END AS city FROM fixed
)
SELECT table_name,
       COUNT(*) FILTER (WHERE rtrim(lower(city)) = 'null') AS exact_sentinels,
       COUNT(*) FILTER (WHERE contains(lower(city), 'null')) AS substring_sentinels
FROM final GROUP BY table_name
