SELECT
    sku_id,
    count(*) FILTER (stockout_gap_units > 0) AS short_stores,
    sum(stockout_gap_units) AS gap_units,
    count(*) FILTER (overstock_excess_units > 0) AS surplus_stores,
    sum(overstock_excess_units) AS excess_units,
    least(gap_units, excess_units) AS movable_units,
    gap_units - movable_units AS reorder_units,
    movable_units * coalesce(unit_price, 0) AS sales_saved
FROM store_risk_scoring
JOIN sku_catalog USING (sku_id)
GROUP BY sku_id, unit_price
HAVING short_stores > 0
