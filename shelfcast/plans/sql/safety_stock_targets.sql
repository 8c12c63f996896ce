SELECT
    sku_id,
    safety_stock,
    quantile_disc(shortfall, 0.95) AS target_units,
    target_units - safety_stock AS change_units,
    change_units * cost_price AS capital_change
FROM past_shortfalls
JOIN catalog_stock USING (sku_id)
WHERE shortfall IS NOT NULL
GROUP BY sku_id, safety_stock, cost_price
