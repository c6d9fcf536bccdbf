-- Cleaned web events with browser, traffic source and event type replaced by dimension ids.
WITH ce AS (
WITH lk AS (
    SELECT column2, column4, MIN(column3) AS place
    FROM postal_lookup WHERE column3 IS NOT NULL GROUP BY column2, column4
),
r AS (
    SELECT e.*, CASE WHEN e.city IS NOT NULL AND contains(lower(e.city), 'null') AND lk.place IS NOT NULL
                     THEN lk.place ELSE e.city END AS city2
    FROM web_events e LEFT JOIN lk ON lk.column2 = e.postal_code AND lk.column4 = e.state
)
SELECT id, user_id, sequence_number, session_id,
       CAST(regexp_replace(created_at, ' UTC$', '') AS TIMESTAMP) AS created_at,
       CASE WHEN contains(lower(city2), 'null') THEN 'Unknown' ELSE city2 END AS city,
       state, postal_code, browser, traffic_source, uri, event_type
FROM r
),
bd AS (
WITH v AS (SELECT browser FROM web_events),
m AS (SELECT rtrim(lower(browser)) AS k, MIN(browser) AS name FROM v WHERE browser IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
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
),
etd AS (
WITH v AS (SELECT event_type FROM web_events),
m AS (SELECT rtrim(lower(event_type)) AS k, MIN(event_type) AS name FROM v WHERE event_type IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS id, name FROM m
)
SELECT ce.id, ce.user_id, ce.sequence_number, ce.session_id, ce.created_at, ce.city, ce.state, ce.postal_code, ce.uri,
       bd.id AS browser_id, tsd.id AS traffic_source_id, etd.id AS event_type_id
FROM ce
LEFT JOIN bd ON rtrim(lower(bd.name)) = rtrim(lower(ce.browser))
LEFT JOIN tsd ON rtrim(lower(tsd.name)) = rtrim(lower(ce.traffic_source))
LEFT JOIN etd ON rtrim(lower(etd.name)) = rtrim(lower(ce.event_type))
