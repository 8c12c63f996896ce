SELECT
    *,
    CASE
        WHEN row_number() OVER (
            PARTITION BY date, receipt_id, store_id, sku_id, customer_id,
                quantity, unit_price, total_value, discount_pct, promo_id
            ORDER BY loaded_on NULLS LAST, remark NULLS LAST
        ) > 1 THEN 'repeat'
        WHEN date IS NULL THEN 'no_date'
        WHEN sku_id IS NULL THEN 'no_sku'
        WHEN quantity IS NULL THEN 'no_quantity'
        WHEN total_value IS NULL THEN 'no_value'
        WHEN quantity <= 0 THEN 'quantity_not_positive'
        WHEN total_value < 0 THEN 'negative_value'
        ELSE 'kept'
    END AS outcome
FROM raw_sales
