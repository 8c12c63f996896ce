WITH RECURSIVE new_weeks AS (
    SELECT unnest(generate_series(greatest(min(week_start), max(week_start) - 21), max(week_start), INTERVAL 7 DAY))::DATE
        AS week_start
    FROM weekly_demand_upsert
), new_steps AS (
    SELECT
        sku_id, max(week_start) + 7 AS forecast_start, 0 AS step,
        list(coalesce(units_sold, 0) ORDER BY week_start DESC) AS latest
    FROM sku_catalog
    CROSS JOIN new_weeks
    LEFT JOIN weekly_demand_upsert USING (sku_id, week_start)
    GROUP BY sku_id
    UNION ALL
    SELECT sku_id, forecast_start, step + 1, list_prepend(list_avg(latest), latest)[1:4] FROM new_steps WHERE step < 8
), plans AS (
    SELECT sku_id, forecast_start, sum(latest[1]) AS demand, coalesce(stock_on_hand, 0) AS stock,
        coalesce(reorder_point, 0) AS reorder_at, coalesce(safety_stock, 0) AS safety
    FROM new_steps LEFT JOIN stock_positions USING (sku_id) WHERE step > 0 GROUP BY ALL
    UNION ALL
    SELECT sku_id, NULL, sum(prediction), stock_on_hand, reorder_point, safety_stock
    FROM recursive_mean_forecast JOIN catalog_stock USING (sku_id) GROUP BY ALL
), scored AS (
    SELECT *, if(
        stock < greatest(reorder_at, demand),
        if(stock > demand + safety, 'Watch / volatile', 'Reorder now'),
        if(stock > demand + safety, 'Markdown / clear', 'Healthy')
    ) AS action
    FROM plans
)
SELECT
    sku_id, new.forecast_start, old.demand AS old_forecast_units, old.action AS old_action,
    new.demand AS forecast_8w_units, new.stock AS stock_on_hand, new.action,
    greatest(new.demand - new.stock, 0) * unit_price AS sales_at_risk,
    greatest(new.stock - (new.demand + new.safety), 0) * cost_price AS capital_locked
FROM (SELECT * FROM scored WHERE forecast_start IS NOT NULL) AS new
LEFT JOIN (SELECT * FROM scored WHERE forecast_start IS NULL) AS old USING (sku_id)
JOIN catalog_stock USING (sku_id)
