WITH actuals AS (
    SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, sku_id, sum(quantity) AS actual
    FROM distinct_feed_sales
    GROUP BY ALL
)
SELECT
    week_start,
    sum(prediction) AS forecast_units,
    sum(coalesce(actual, 0)) AS actual_units,
    sum(abs(prediction - coalesce(actual, 0))) AS absolute_error,
    absolute_error / nullif(actual_units, 0) AS wape
FROM seasonal_naive_forecast
LEFT JOIN actuals USING (week_start, sku_id)
GROUP BY week_start
