SELECT
    sku_id, forecast_8w_units, stock_on_hand, action, sales_at_risk, capital_locked,
    list({'week_start': week_start, 'prediction': prediction} ORDER BY week_start) AS forecast
FROM score_inventory_risk
JOIN seasonal_naive_forecast USING (sku_id)
GROUP BY ALL
