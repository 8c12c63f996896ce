WITH grid AS (
    SELECT
        CAST(unnest((
            SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY) FROM weekly_demand
        )) AS DATE) AS week_start,
        sku_id,
        category
    FROM sku_catalog
)
SELECT week_start, sku_id, coalesce(units_sold, 0) AS units_sold, coalesce(revenue, 0) AS revenue, category
FROM grid
LEFT JOIN weekly_demand USING (week_start, sku_id)
