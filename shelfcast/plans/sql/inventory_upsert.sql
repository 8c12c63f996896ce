WITH complete AS (
    SELECT *
    FROM inventory_recounts
    WHERE store_id IS NOT NULL AND sku_id IS NOT NULL AND counted_at IS NOT NULL
        AND NOT isnan(stock_on_hand) AND NOT isnan(reorder_point) AND NOT isnan(safety_stock)
)
SELECT
    store_id, sku_id, stock_on_hand, reorder_point, safety_stock, counted_at, recount_id,
    CASE
        WHEN recount_id IS NULL THEN 'kept'
        WHEN bool_or(recount_id IS NULL) OVER (PARTITION BY store_id, sku_id) THEN 'updated'
        ELSE 'inserted'
    END AS status
FROM (SELECT * FROM inventory_by_store UNION ALL BY NAME SELECT * FROM complete)
QUALIFY row_number() OVER (PARTITION BY store_id, sku_id ORDER BY counted_at DESC NULLS LAST, recount_id DESC) = 1
