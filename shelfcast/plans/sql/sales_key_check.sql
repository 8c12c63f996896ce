WITH ids AS (
    SELECT 'sku_id' AS key_column, sku_id AS id, total_value, sku_id IN (SELECT sku_id FROM sku_master) AS known
    FROM clean_sales
    UNION ALL
    SELECT 'store_id', store_id, total_value, store_id IN (SELECT store_id FROM store_master) FROM clean_sales
    UNION ALL
    SELECT 'customer_id', customer_id, total_value, customer_id IN (SELECT customer_id FROM customer_master)
    FROM clean_sales
    UNION ALL
    SELECT 'promo_id', promo_id, total_value, promo_id IN (SELECT promo_id FROM promotions) FROM clean_sales
)
SELECT
    key_column,
    count(total_value) AS line_count,
    count(total_value) - count(id) AS null_lines,
    count(id) FILTER (known IS NOT TRUE) AS unknown_lines,
    count(DISTINCT id) FILTER (known IS NOT TRUE) AS unknown_keys,
    coalesce(sum(total_value) FILTER (id IS NOT NULL AND known IS NOT TRUE), 0) AS unknown_revenue
FROM (SELECT unnest(['sku_id', 'store_id', 'customer_id', 'promo_id']) AS key_column)
LEFT JOIN ids USING (key_column)
GROUP BY key_column
