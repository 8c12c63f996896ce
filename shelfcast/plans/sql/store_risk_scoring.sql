WITH amounts AS (
    SELECT store_id, sku_id, quantity
    FROM clean_sales
    WHERE week_start + 364 IN (SELECT week_start FROM seasonal_naive_forecast)
    UNION ALL BY NAME
    SELECT * FROM inventory_by_store
),
pairs AS (
    SELECT
        store_id,
        sku_id,
        coalesce(sum(quantity), 0) AS forecast_8w_units,
        coalesce(sum(stock_on_hand), 0) AS stock_on_hand,
        coalesce(sum(reorder_point), 0) AS reorder_point,
        coalesce(sum(safety_stock), 0) AS safety_stock
    FROM amounts
    WHERE store_id IN (SELECT store_id FROM store_master)
    GROUP BY store_id, sku_id
)
SELECT
    pairs.*,
    greatest(forecast_8w_units - stock_on_hand, 0) AS stockout_gap_units,
    greatest(stock_on_hand - (forecast_8w_units + safety_stock), 0) AS overstock_excess_units,
    if(
        stock_on_hand < greatest(reorder_point, forecast_8w_units),
        if(stock_on_hand > forecast_8w_units + safety_stock, 'Watch / volatile', 'Reorder now'),
        if(stock_on_hand > forecast_8w_units + safety_stock, 'Markdown / clear', 'Healthy')
    ) AS action,
    stockout_gap_units * coalesce(unit_price, 0) AS sales_at_risk,
    overstock_excess_units * coalesce(cost_price, 0) AS capital_locked
FROM pairs
JOIN sku_catalog USING (sku_id)
