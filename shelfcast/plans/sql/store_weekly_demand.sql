SELECT
    week_start,
    store_id,
    sku_id,
    sum(quantity) AS units_sold,
    sum(total_value) AS revenue,
    count(DISTINCT receipt_id) AS transactions,
    count(DISTINCT customer_id) AS customers,
    sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY week_start, sku_id) AS store_share
FROM clean_sales
WHERE store_id IS NOT NULL
GROUP BY week_start, store_id, sku_id
