-- Sentinel cities repaired by the lookup and those marked Unknown, per table and country.
WITH lku AS (
    SELECT column1, column2, MIN(column3) AS place FROM postal_lookup WHERE column3 IS NOT NULL GROUP BY 1, 2
),
lke AS (
    SELECT column2, column4, MIN(column3) AS place FROM postal_lookup WHERE column3 IS NOT NULL GROUP BY 1, 2
),
u AS (
    SELECT 'shop_users' AS table_name, s.country, lku.place
    FROM shop_users s
    LEFT JOIN lku ON lku.column1 = CASE s.country WHEN 'United States' THEN 'US' WHEN 'Spain' THEN 'ES'
                                                  WHEN 'Brasil' THEN 'BR' WHEN 'Germany' THEN 'DE' END
                 AND lku.column2 = s.postal_code
    WHERE contains(lower(s.city), 'null')
),
e AS (
    SELECT 'web_events' AS table_name, CAST(NULL AS VARCHAR) AS country, lke.place
    FROM web_events w
    LEFT JOIN lke ON lke.column2 = w.postal_code AND lke.column4 = w.state
    WHERE contains(lower(w.city), 'null')
),
s AS (
    SELECT table_name, country,
           CASE WHEN place IS NULL OR contains(lower(place), 'null') THEN 'Unknown' ELSE place END AS city
    FROM (SELECT * FROM u UNION ALL SELECT * FROM e)
)
SELECT table_name, country, COUNT(*) AS sentinel_rows,
       COUNT(*) FILTER (WHERE city <> 'Unknown') AS repaired_rows,
       COUNT(*) FILTER (WHERE city = 'Unknown') AS unknown_rows
FROM s GROUP BY table_name, country
