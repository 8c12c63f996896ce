WITH recounted AS (
    SELECT
        sku_id, forecast_8w_units, unit_price, cost_price,
        risk.stock_on_hand AS old_stock,
        action AS old_action,
        coalesce(now.stock_on_hand, 0) AS stock_on_hand,
        coalesce(now.reorder_point, 0) AS reorder_point,
        coalesce(now.safety_stock, 0) AS safety_stock
    FROM score_inventory_risk AS risk
    LEFT JOIN stock_positions AS now USING (sku_id)
)
SELECT
    sku_id,
    old_stock,
    stock_on_hand AS new_stock,
    old_action,
    if(
        stock_on_hand < greatest(reorder_point, forecast_8w_units),
        if(stock_on_hand > forecast_8w_units + safety_stock, 'Watch / volatile', 'Reorder now'),
        if(stock_on_hand > forecast_8w_units + safety_stock, 'Markdown / clear', 'Healthy')
    ) AS new_action,
    new_action <> old_action AS action_changed,
    greatest(forecast_8w_units - stock_on_hand, 0) * unit_price AS sales_at_risk,
    greatest(stock_on_hand - (forecast_8w_units + safety_stock), 0) * cost_price AS capital_locked
FROM recounted
