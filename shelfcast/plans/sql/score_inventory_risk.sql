WITH totals AS (
    SELECT sku_id, sum(prediction) AS forecast_8w_units, avg(prediction) AS avg_weekly_forecast
    FROM seasonal_naive_forecast
    GROUP BY sku_id
),
raised AS (
    SELECT sku_id, list(flag) AS flags FROM sku_inventory_flags GROUP BY sku_id
)
SELECT
    totals.*,
    catalog_stock.* EXCLUDE (sku_id),
    greatest(forecast_8w_units - stock_on_hand, 0) AS stockout_gap_units,
    greatest(stock_on_hand - (forecast_8w_units + safety_stock), 0) AS overstock_excess_units,
    stock_on_hand < greatest(reorder_point, forecast_8w_units) AS stockout_high,
    stock_on_hand > forecast_8w_units + safety_stock AS overstock_high,
    least(100, 100 * forecast_8w_units / greatest(stock_on_hand, 1)) AS stockout_risk_pct,
    stock_on_hand / greatest(forecast_8w_units, 1) AS overstock_ratio,
    if(
        stock_on_hand < greatest(reorder_point, forecast_8w_units),
        if(stock_on_hand > forecast_8w_units + safety_stock, 'Watch / volatile', 'Reorder now'),
        if(stock_on_hand > forecast_8w_units + safety_stock, 'Markdown / clear', 'Healthy')
    ) AS action,
    stockout_gap_units * unit_price AS sales_at_risk,
    overstock_excess_units * cost_price AS capital_locked,
    CAST(list_contains(flags, 'STOCKOUT_RISK') IS TRUE AS INTEGER) AS risk_flag_source,
    CAST(list_contains(flags, 'SLOW_MOVER') IS TRUE AS INTEGER) AS slow_mover_flag,
    sales_at_risk + capital_locked AS priority_value
FROM totals
JOIN catalog_stock USING (sku_id)
LEFT JOIN raised USING (sku_id)
