-- Traffic sources shared by users and web events: users' sources first, then Adwords and
-- YouTube in that order, then any other event source, each group in key order.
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
