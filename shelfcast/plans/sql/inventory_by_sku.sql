SELECT
    sku_id,
    count(DISTINCT store_id) AS stores_with_inventory,
    coalesce(sum(stock_on_hand), 0) AS stock_on_hand,
    coalesce(sum(reorder_point), 0) AS reorder_point,
    coalesce(sum(safety_stock), 0) AS safety_stock
FROM (SELECT DISTINCT * FROM raw_inventory WHERE sku_id IS NOT NULL)
GROUP BY sku_id
