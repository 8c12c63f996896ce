SELECT * FROM sku_totals ORDER BY round(revenue, 2) DESC, sku_id LIMIT 20
