SELECT * REPLACE (
    if(isnan(stock_on_hand), NULL, stock_on_hand) AS stock_on_hand,
    if(isnan(reorder_point), NULL, reorder_point) AS reorder_point,
    if(isnan(safety_stock), NULL, safety_stock) AS safety_stock
)
FROM inventory_snapshot
