WITH demand AS (
    SELECT fold_cutoff, sku_id, sum(naive52) AS planned, sum(units_sold) AS actual
    FROM baseline_backtest_predictions
    GROUP BY fold_cutoff, sku_id
)
SELECT
    fold_cutoff,
    if(
        stock_on_hand < greatest(reorder_point, planned),
        if(stock_on_hand > planned + safety_stock, 'Watch / volatile', 'Reorder now'),
        if(stock_on_hand > planned + safety_stock, 'Markdown / clear', 'Healthy')
    ) AS planned_action,
    if(
        stock_on_hand < greatest(reorder_point, actual),
        if(stock_on_hand > actual + safety_stock, 'Watch / volatile', 'Reorder now'),
        if(stock_on_hand > actual + safety_stock, 'Markdown / clear', 'Healthy')
    ) AS hindsight_action,
    count(*) AS sku_count,
    sum(planned) AS planned_units,
    sum(actual) AS actual_units
FROM demand
JOIN catalog_stock USING (sku_id)
GROUP BY ALL
