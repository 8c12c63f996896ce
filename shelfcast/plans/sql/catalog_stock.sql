SELECT
    sku_id,
    coalesce(stock_on_hand, 0) AS stock_on_hand,
    coalesce(reorder_point, 0) AS reorder_point,
    coalesce(safety_stock, 0) AS safety_stock,
    stores_with_inventory AS stores,
    sku_name,
    category,
    coalesce(unit_price, 0) AS unit_price,
    coalesce(cost_price, 0) AS cost_price
FROM sku_catalog
LEFT JOIN inventory_by_sku USING (sku_id)
