WITH scenarios AS (
    SELECT
        demand_pct,
        planned_action,
        forecast_8w_units * (demand_pct / 100) AS demand,
        if(
            stock_on_hand < greatest(reorder_point, demand),
            if(stock_on_hand > demand + safety_stock, 'Watch / volatile', 'Reorder now'),
            if(stock_on_hand > demand + safety_stock, 'Markdown / clear', 'Healthy')
        ) AS action,
        greatest(demand - stock_on_hand, 0) * unit_price AS sales_at_risk,
        greatest(stock_on_hand - (demand + safety_stock), 0) * cost_price AS capital_locked
    FROM (SELECT *, action AS planned_action, unnest([75, 100, 125]) AS demand_pct FROM score_inventory_risk)
)
SELECT
    demand_pct,
    coalesce(sum(sales_at_risk), 0) AS total_sales_at_risk,
    coalesce(sum(capital_locked), 0) AS total_capital_locked,
    count(*) FILTER (action = 'Reorder now') AS reorder_now_skus,
    count(*) FILTER (action = 'Markdown / clear') AS markdown_clear_skus,
    count(*) FILTER (action = 'Watch / volatile') AS watch_skus,
    count(*) FILTER (action = 'Healthy') AS healthy_skus,
    count(*) FILTER (action <> planned_action) AS changed_skus
FROM (SELECT unnest([75, 100, 125]) AS demand_pct)
LEFT JOIN scenarios USING (demand_pct)
GROUP BY demand_pct
