-- Stock units never ordered, their mean age in days and the oldest, per distribution center.
WITH u AS (
    SELECT product_distribution_center_id AS distribution_center_id,
           CAST(regexp_replace(created_at, ' UTC$', '') AS TIMESTAMP) AS created_at
    FROM inventory_items
    WHERE id NOT IN (SELECT inventory_item_id FROM order_items WHERE inventory_item_id IS NOT NULL)
)
SELECT distribution_center_id, COUNT(*) AS unsold_units,
       CAST(SUM(CAST(date_sub('microsecond', created_at, TIMESTAMP '2025-01-01 00:00:00') AS DECIMAL(38,8))) AS DOUBLE)
         / NULLIF(CAST(COUNT(created_at) AS DOUBLE), 0) / 86400000000.0 AS avg_age_days,
       MIN(created_at) AS oldest_created_at
FROM u GROUP BY 1
