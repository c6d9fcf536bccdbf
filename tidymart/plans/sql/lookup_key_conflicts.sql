-- Postal lookup keys with several places, the place the repair picks and the sentinel cities it affects.
WITH lk AS (SELECT * FROM postal_lookup WHERE column3 IS NOT NULL),
u AS (
    SELECT CASE country WHEN 'United States' THEN 'US' WHEN 'Spain' THEN 'ES' WHEN 'Brasil' THEN 'BR'
                        WHEN 'Germany' THEN 'DE' END AS k1, postal_code AS k2, COUNT(*) AS n
    FROM shop_users WHERE contains(lower(city), 'null') GROUP BY 1, 2
),
e AS (SELECT postal_code AS k1, state AS k2, COUNT(*) AS n FROM web_events WHERE contains(lower(city), 'null') GROUP BY 1, 2),
cu AS (SELECT column1 AS k1, column2 AS k2, COUNT(DISTINCT column3) AS places, MIN(column3) AS chosen_place
       FROM lk GROUP BY 1, 2 HAVING COUNT(DISTINCT column3) > 1),
ce AS (SELECT column2 AS k1, column4 AS k2, COUNT(DISTINCT column3) AS places, MIN(column3) AS chosen_place
       FROM lk GROUP BY 1, 2 HAVING COUNT(DISTINCT column3) > 1)
SELECT 'country_code+postal_code' AS lookup_key, cu.k1 AS first_key, cu.k2 AS second_key, cu.places, cu.chosen_place,
       COALESCE(u.n, 0) AS affected_rows
FROM cu LEFT JOIN u ON u.k1 = cu.k1 AND u.k2 = cu.k2
UNION ALL
SELECT 'postal_code+state', ce.k1, ce.k2, ce.places, ce.chosen_place, COALESCE(e.n, 0)
FROM ce LEFT JOIN e ON e.k1 = ce.k1 AND e.k2 = ce.k2
