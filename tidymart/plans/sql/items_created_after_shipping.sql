-- Order lines created after they were shipped.
WITH t AS (
    SELECT CAST(regexp_replace(created_at, ' UTC$', '') AS TIMESTAMP) AS c,
           CAST(regexp_replace(shipped_at, ' UTC$', '') AS TIMESTAMP) AS s
    FROM order_items
)
SELECT COUNT(*) FILTER (WHERE c IS NOT NULL AND s IS NOT NULL) AS with_both,
       COUNT(*) FILTER (WHERE c > s) AS created_after_shipped
FROM t
