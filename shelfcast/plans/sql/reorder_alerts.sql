WITH days AS (
    SELECT sku_id, CAST(date AS DATE) AS day, sum(sum(quantity)) OVER (PARTITION BY sku_id ORDER BY day) AS sold
    FROM distinct_feed_sales
    WHERE date >= TIMESTAMP '2026-01-01'
    GROUP BY sku_id, day
)
SELECT sku_id, day AS alert_date, stock_on_hand, reorder_point, stock_on_hand - sold AS remaining_stock
FROM days
JOIN inventory_by_sku USING (sku_id)
WHERE stock_on_hand >= reorder_point AND stock_on_hand - sold < reorder_point
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY day) = 1
