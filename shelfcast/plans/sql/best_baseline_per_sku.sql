WITH errors AS (
    SELECT
        sku_id,
        coalesce(sum(abs(units_sold - prediction)), 0) AS recursive_error,
        coalesce(sum(abs(units_sold - naive52)), 0) AS naive_error,
        if(naive_error - recursive_error > 1e-9, 'recursive_mean', 'seasonal_naive') AS method
    FROM sku_catalog
    LEFT JOIN baseline_backtest_predictions USING (sku_id)
    GROUP BY sku_id
),
forecasts AS (
    SELECT *, 'recursive_mean' AS method FROM recursive_mean_forecast
    UNION ALL
    SELECT *, 'seasonal_naive' FROM seasonal_naive_forecast
)
SELECT errors.*, sum(prediction) AS forecast_8w_units FROM errors JOIN forecasts USING (sku_id, method) GROUP BY ALL
