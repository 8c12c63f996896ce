SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY week_start) AS point_number
FROM (
    SELECT sku_id, week_start, 'actual' AS series, units_sold AS units
    FROM weekly_demand
    SEMI JOIN sku_catalog USING (sku_id)
    UNION ALL
    SELECT sku_id, week_start, 'forecast', prediction FROM seasonal_naive_forecast
)
