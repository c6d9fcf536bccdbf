-- Primary key, unique, not-null and length checks of the six dimensions.
WITH d_brands AS (
WITH v AS (SELECT COALESCE(brand, 'Unbranded') AS brand, category, department FROM products),
m AS (SELECT rtrim(lower(brand)) AS k, MIN(brand) AS name FROM v WHERE brand IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
),
d_categories AS (
WITH v AS (SELECT COALESCE(brand, 'Unbranded') AS brand, category, department FROM products),
m AS (SELECT rtrim(lower(category)) AS k, MIN(category) AS name FROM v WHERE category IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
),
d_departments AS (
WITH v AS (SELECT COALESCE(brand, 'Unbranded') AS brand, category, department FROM products),
m AS (SELECT rtrim(lower(department)) AS k, MIN(department) AS name FROM v WHERE department IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
),
d_traffic_sources AS (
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
),
d_browsers AS (
WITH v AS (SELECT browser FROM web_events),
m AS (SELECT rtrim(lower(browser)) AS k, MIN(browser) AS name FROM v WHERE browser IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
),
d_event_types AS (
WITH v AS (SELECT event_type FROM web_events),
m AS (SELECT rtrim(lower(event_type)) AS k, MIN(event_type) AS name FROM v WHERE event_type IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
)
SELECT *, duplicate_ids = 0 AND null_ids = 0 AND null_names = 0 AND duplicate_names = 0 AND long_names = 0 AS passed FROM (
SELECT 'brands' AS table_name, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT id FROM d_brands WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS duplicate_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids,
       COUNT(*) FILTER (WHERE name IS NULL) AS null_names,
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM d_brands WHERE name IS NOT NULL
            GROUP BY rtrim(lower(name)) HAVING COUNT(*) > 1)) AS duplicate_names,
       COUNT(*) FILTER (WHERE length(name) > 255) AS long_names
FROM d_brands
UNION ALL
SELECT 'categories' AS table_name, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT id FROM d_categories WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS duplicate_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids,
       COUNT(*) FILTER (WHERE name IS NULL) AS null_names,
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM d_categories WHERE name IS NOT NULL
            GROUP BY rtrim(lower(name)) HAVING COUNT(*) > 1)) AS duplicate_names,
       COUNT(*) FILTER (WHERE length(name) > 255) AS long_names
FROM d_categories
UNION ALL
SELECT 'departments' AS table_name, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT id FROM d_departments WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS duplicate_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids,
       COUNT(*) FILTER (WHERE name IS NULL) AS null_names,
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM d_departments WHERE name IS NOT NULL
            GROUP BY rtrim(lower(name)) HAVING COUNT(*) > 1)) AS duplicate_names,
       COUNT(*) FILTER (WHERE length(name) > 255) AS long_names
FROM d_departments
UNION ALL
SELECT 'traffic_sources' AS table_name, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT id FROM d_traffic_sources WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS duplicate_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids,
       COUNT(*) FILTER (WHERE name IS NULL) AS null_names,
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM d_traffic_sources WHERE name IS NOT NULL
            GROUP BY rtrim(lower(name)) HAVING COUNT(*) > 1)) AS duplicate_names,
       COUNT(*) FILTER (WHERE length(name) > 255) AS long_names
FROM d_traffic_sources
UNION ALL
SELECT 'browsers' AS table_name, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT id FROM d_browsers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS duplicate_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids,
       COUNT(*) FILTER (WHERE name IS NULL) AS null_names,
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM d_browsers WHERE name IS NOT NULL
            GROUP BY rtrim(lower(name)) HAVING COUNT(*) > 1)) AS duplicate_names,
       COUNT(*) FILTER (WHERE length(name) > 255) AS long_names
FROM d_browsers
UNION ALL
SELECT 'event_types' AS table_name, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT id FROM d_event_types WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS duplicate_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids,
       COUNT(*) FILTER (WHERE name IS NULL) AS null_names,
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM d_event_types WHERE name IS NOT NULL
            GROUP BY rtrim(lower(name)) HAVING COUNT(*) > 1)) AS duplicate_names,
       COUNT(*) FILTER (WHERE length(name) > 255) AS long_names
FROM d_event_types
)
