WITH targets AS (
    SELECT (SELECT max(week_start) FROM weekly_demand) + 7 * unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS week_start, sku_id
    FROM sku_catalog
)
SELECT targets.*, coalesce(units_sold, 0) AS prediction
FROM targets
LEFT JOIN weekly_demand AS earlier ON earlier.sku_id = targets.sku_id AND earlier.week_start = targets.week_start - 364
WHERE targets.week_start IS NOT NULL
