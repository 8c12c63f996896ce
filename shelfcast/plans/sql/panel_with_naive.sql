SELECT *, lag(units_sold, 52, 0) OVER (PARTITION BY sku_id ORDER BY week_start) AS naive52 FROM dense_panel
