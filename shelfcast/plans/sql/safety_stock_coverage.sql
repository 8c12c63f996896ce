SELECT
    sku_id,
    safety_stock,
    count(shortfall) AS window_count,
    avg(CAST(shortfall <= safety_stock AS INTEGER)) AS covered_share,
    max(shortfall) AS worst_shortfall
FROM past_shortfalls
JOIN catalog_stock USING (sku_id)
GROUP BY sku_id, safety_stock
