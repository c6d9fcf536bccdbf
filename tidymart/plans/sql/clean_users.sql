-- Users: sentinel cities repaired by (country code, postal code), the rest Unknown.
WITH lk AS (
    SELECT column1, column2, MIN(column3) AS place
    FROM postal_lookup WHERE column3 IS NOT NULL GROUP BY column1, column2
),
u AS (
    SELECT *, CASE country WHEN 'United States' THEN 'US' WHEN 'Spain' THEN 'ES'
                           WHEN 'Brasil' THEN 'BR' WHEN 'Germany' THEN 'DE' END AS code
    FROM shop_users
),
r AS (
    SELECT u.*, CASE WHEN u.city IS NOT NULL AND contains(lower(u.city), 'null') AND lk.place IS NOT NULL
                     THEN lk.place ELSE u.city END AS city2
    FROM u LEFT JOIN lk ON lk.column1 = u.code AND lk.column2 = u.postal_code
)
SELECT id,
       CASE WHEN contains(lower(city2), 'null') THEN 'Unknown' ELSE city2 END AS city,
       state, postal_code, country, traffic_source,
       CAST(regexp_replace(created_at, ' UTC$', '') AS TIMESTAMP) AS created_at
FROM r
