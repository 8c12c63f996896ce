SELECT
    sku_id,
    count(*) AS stores_with_inventory,
    count(recount_id) AS recounted_stores,
    sum(stock_on_hand) AS stock_on_hand,
    sum(reorder_point) AS reorder_point,
    sum(safety_stock) AS safety_stock,
    max(counted_at) AS last_counted_at
FROM inventory_upsert
GROUP BY sku_id
