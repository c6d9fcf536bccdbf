-- Cleaned users with the traffic source replaced by its dimension id.
WITH cu AS (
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
),
tsd AS (
WITH um AS (
    SELECT rtrim(lower(traffic_source)) AS k, MIN(traffic_source) AS name
    FROM shop_users WHERE traffic_source IS NOT NULL GROUP BY 1
),
u AS (SELECT row_number() OVER (ORDER BY k) AS id, k, name FROM um),
lits AS (
    SELECT rtrim(lower(name)) AS k, name, pos FROM (VALUES ('Adwords', 1), ('YouTube', 2)) t(name, pos)
    WHERE rtrim(lower(name)) NOT IN (SELECT k FROM u)
),
l AS (SELECT (SELECT COALESCE(MAX(id), 0) FROM u) + row_number() OVER (ORDER BY pos) AS id, k, name FROM lits),
ul AS (SELECT id, k, name FROM u UNION ALL SELECT id, k, name FROM l),
em AS (
    SELECT * FROM (
        SELECT rtrim(lower(traffic_source)) AS k, MIN(traffic_source) AS name
        FROM web_events WHERE traffic_source IS NOT NULL GROUP BY 1
    ) WHERE k NOT IN (SELECT k FROM ul)
),
e AS (SELECT (SELECT COALESCE(MAX(id), 0) FROM ul) + row_number() OVER (ORDER BY k) AS id, k, name FROM em)
SELECT CAST(id AS BIGINT) AS id, name FROM (SELECT id, name FROM ul UNION ALL SELECT id, name FROM e)
)
SELECT cu.id, cu.city, cu.state, cu.postal_code, cu.country, cu.created_at, tsd.id AS traffic_source_id
FROM cu LEFT JOIN tsd ON rtrim(lower(tsd.name)) = rtrim(lower(cu.traffic_source))
