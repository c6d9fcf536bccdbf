-- Web events: sentinel cities repaired by (postal code, state), the rest Unknown.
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
