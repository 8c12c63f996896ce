WITH counts AS (
    SELECT store_id, sku_id, counted_at, arg_max(stock_on_hand, recount_id) AS counted_stock
    FROM inventory_recounts
    WHERE store_id IS NOT NULL AND sku_id IS NOT NULL AND counted_at >= DATE '2026-01-01'
        AND NOT isnan(stock_on_hand) AND NOT isnan(reorder_point) AND NOT isnan(safety_stock)
    GROUP BY ALL
), intervals AS (
    SELECT
        counts.*,
        lag(counted_at) OVER in_time AS previous_at,
        coalesce(lag(counted_stock) OVER in_time, stock_on_hand, 0) AS previous_stock
    FROM counts
    LEFT JOIN inventory_by_store USING (store_id, sku_id)
    WINDOW in_time AS (PARTITION BY store_id, sku_id ORDER BY counted_at)
), sold AS (
    SELECT
        intervals.*,
        coalesce(
            sum(quantity) FILTER (date BETWEEN DATE '2026-01-01' AND counted_at AND coalesce(date > previous_at, true)), 0
        ) AS units_sold
    FROM intervals
    LEFT JOIN distinct_feed_sales USING (store_id, sku_id)
    GROUP BY ALL
)
SELECT *, counted_stock - previous_stock + units_sold AS unexplained_units FROM sold
