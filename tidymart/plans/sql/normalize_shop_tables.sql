-- Rows and sorted column names of the 13 tables of the normalized model.
SELECT 'distribution_centers' AS table_name, (SELECT COUNT(*) FROM distribution_centers) AS rows, ['id', 'latitude', 'longitude', 'name'] AS column_names
UNION ALL
SELECT 'products' AS table_name, (SELECT COUNT(*) FROM products) AS rows, ['brand_id', 'category_id', 'cost', 'department_id', 'distribution_center_id', 'id', 'name', 'retail_price', 'sku'] AS column_names
UNION ALL
SELECT 'categories' AS table_name, (SELECT COUNT(*) FROM (
WITH v AS (SELECT COALESCE(brand, 'Unbranded') AS brand, category, department FROM products),
m AS (SELECT rtrim(lower(category)) AS k, MIN(category) AS name FROM v WHERE category IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
)) AS rows, ['id', 'name'] AS column_names
UNION ALL
SELECT 'brands' AS table_name, (SELECT COUNT(*) FROM (
WITH v AS (SELECT COALESCE(brand, 'Unbranded') AS brand, category, department FROM products),
m AS (SELECT rtrim(lower(brand)) AS k, MIN(brand) AS name FROM v WHERE brand IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
)) AS rows, ['id', 'name'] AS column_names
UNION ALL
SELECT 'departments' AS table_name, (SELECT COUNT(*) FROM (
WITH v AS (SELECT COALESCE(brand, 'Unbranded') AS brand, category, department FROM products),
m AS (SELECT rtrim(lower(department)) AS k, MIN(department) AS name FROM v WHERE department IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
)) AS rows, ['id', 'name'] AS column_names
UNION ALL
SELECT 'shop_users' AS table_name, (SELECT COUNT(*) FROM shop_users) AS rows, ['city', 'country', 'created_at', 'id', 'postal_code', 'state', 'traffic_source_id'] AS column_names
UNION ALL
SELECT 'traffic_sources' AS table_name, (SELECT COUNT(*) FROM (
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
)) AS rows, ['id', 'name'] AS column_names
UNION ALL
SELECT 'shop_orders' AS table_name, (SELECT COUNT(*) FROM shop_orders) AS rows, ['created_at', 'delivered_at', 'id', 'returned_at', 'shipped_at', 'status', 'user_id'] AS column_names
UNION ALL
SELECT 'order_items' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, product_id FROM order_items)) AS rows, ['id', 'order_id', 'product_id', 'quantity'] AS column_names
UNION ALL
SELECT 'web_events' AS table_name, (SELECT COUNT(*) FROM web_events) AS rows, ['browser_id', 'city', 'created_at', 'event_type_id', 'id', 'postal_code', 'sequence_number', 'session_id', 'state', 'traffic_source_id', 'uri', 'user_id'] AS column_names
UNION ALL
SELECT 'browsers' AS table_name, (SELECT COUNT(*) FROM (
WITH v AS (SELECT browser FROM web_events),
m AS (SELECT rtrim(lower(browser)) AS k, MIN(browser) AS name FROM v WHERE browser IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
)) AS rows, ['id', 'name'] AS column_names
UNION ALL
SELECT 'event_types' AS table_name, (SELECT COUNT(*) FROM (
WITH v AS (SELECT event_type FROM web_events),
m AS (SELECT rtrim(lower(event_type)) AS k, MIN(event_type) AS name FROM v WHERE event_type IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
)) AS rows, ['id', 'name'] AS column_names
UNION ALL
SELECT 'start_to_end_purchase_events' AS table_name, (SELECT COUNT(*) FROM (
WITH e AS (
    SELECT user_id, session_id, sequence_number AS seq, traffic_source,
           CAST(regexp_replace(created_at, ' UTC$', '') AS TIMESTAMP) AS ts,
           lower(event_type) = 'purchase' AS p
    FROM web_events WHERE session_id IS NOT NULL
),
r AS (
    SELECT e.*, MIN(seq) OVER w AS mn, MAX(CASE WHEN p THEN seq END) OVER w AS mx
    FROM e WINDOW w AS (PARTITION BY user_id, session_id)
),
s AS (
    SELECT user_id, session_id,
           ANY_VALUE(mn) AS start_seq_number, MIN(ts) FILTER (WHERE seq = mn) AS start_time,
           ANY_VALUE(mx) AS end_seq_number, MAX(ts) FILTER (WHERE p AND seq = mx) AS purchase_time,
           MIN(traffic_source) FILTER (WHERE seq = mn) AS traffic_source
    FROM r GROUP BY user_id, session_id
),
ps AS (
    SELECT user_id, session_id, start_seq_number, start_time, end_seq_number, purchase_time,
           date_sub('second', start_time, purchase_time) AS time_taken, traffic_source
    FROM s WHERE end_seq_number IS NOT NULL
)
SELECT user_id, session_id, start_seq_number, start_time, end_seq_number, purchase_time, time_taken FROM ps
)) AS rows, ['end_seq_number', 'purchase_time', 'session_id', 'start_seq_number', 'start_time', 'time_taken', 'user_id'] AS column_names
