SELECT *, min(week_start) FILTER (closing_stock < 0) OVER (PARTITION BY sku_id) AS runout_week
FROM (
    SELECT
        sku_id,
        week_start,
        prediction,
        stock_on_hand - sum(prediction) OVER (PARTITION BY sku_id ORDER BY week_start) AS closing_stock
    FROM seasonal_naive_forecast
    JOIN catalog_stock USING (sku_id)
)
